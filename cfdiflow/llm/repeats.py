"""Remove long passages that already stand in an earlier document.

A byte goes if a run of ``length`` bytes around it also occurs in a document
with a smaller doc_id.  Every run belongs to the part of the corpus that the
smallest hash of its short byte groups names, so that equal runs meet wherever
they stand.  Runs whose smallest hash occurs in one document only are never
moved, and equal stretches of text are indexed once.  A stock phrase amid ever
different text would fill one part; the runs of such a part are dealt out anew,
each by a hash of all its bytes.

Each part is indexed by its Burrows-Wheeler transform, of which only the ends
of the runs of equal letters are kept: where they stand in the text, which
suffix sorts before them and how far the two match.  In repetitive text there
are few.  Streaming them along the text gives how far every place matches the
suffix sorted before it; places that match far enough hold equal runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfdiflow.llm.frames import bounded_batches, keyed_text
from cfdiflow.session import stage

LENGTH = 50
# Bytes in a hashed group; the smallest of the 27 groups in a run names it.
GROUP = 24
# Text per part of the corpus.
BYTES_PER_PART = 4 << 20
# Different stretches of a part above which its runs are dealt out singly.
STRETCHES_PER_PART = 2 * BYTES_PER_PART // LENGTH
# Single runs that are cut from a stretch at once.
RUNS_AT_ONCE = 4096
# Stretches that a task looks through for shared ones before it sends them on.
STRETCHES_AT_ONCE = 1 << 20
# Ends the text of a part; no UTF-8 text has this byte.
END = b"\xff"


def run_hashes(data: bytes) -> np.ndarray:
    """For every run of ``LENGTH`` bytes the smallest hash of its groups."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    v = np.frombuffer(data, np.uint8).astype(np.uint64)
    h = (v[:-2] << np.uint64(16) | v[1:-1] << np.uint64(8) | v[2:]) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    for size in (3, 6, 12):  # hashes of 6, 12 and 24 bytes from those of half
        h = (h[:-size] * np.uint64(0xBF58476D1CE4E5B9) + h[size:]) * np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(32)
    for size in (1, 2, 4, 8):
        h = np.minimum(h[:-size], h[size:])
    rest = LENGTH - GROUP + 1 - 16
    return np.minimum(h[:-rest], h[rest:])


def stretches(data: bytes, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring runs of equal hash: first run, end, and a number that has
    the part in its upper and half of the hash in its lower 32 bits."""
    hashes = run_hashes(data)
    if not len(hashes):
        return (np.zeros(0, np.int64),) * 3
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    own = hashes[first]
    code = (own % np.uint64(parts)) << np.uint64(32) | own >> np.uint64(32)
    return first, np.r_[first[1:], len(hashes)], code.astype(np.int64)


def _several(docs: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have a code of several documents, and which are the first of
    their code; ``codes`` are sorted."""
    start = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][:len(codes)])
    if not len(start):
        return np.zeros(0, bool), np.zeros(0, bool)
    several = np.minimum.reduceat(docs, start) != np.maximum.reduceat(docs, start)
    first = np.zeros(len(codes), bool)
    first[start] = True
    return np.repeat(several, np.diff(np.r_[start, len(codes)])), first


def _packed(docs: np.ndarray, codes: np.ndarray, known: bool) -> pa.RecordBatch:
    """One row per part of the sorted ``codes``, with all its numbers."""
    part, start = np.unique(codes >> 32, return_index=True)
    cut = list(zip(start.tolist(), [*start[1:].tolist(), len(codes)]))
    return pa.record_batch([pa.array(part, pa.int64()), pa.array([known] * len(cut), pa.bool_()),
                            pa.array([docs[i:j].tobytes() for i, j in cut], pa.binary()),
                            pa.array([codes[i:j].tobytes() for i, j in cut], pa.binary())], ["part", "known", "docs", "codes"])


def _sift(docs: np.ndarray, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Codes that documents at hand share are known to be shared; of these only
    one document each goes on to meet the rest of the corpus, so that a passage
    of very many documents stays small there."""
    order = np.argsort(codes, kind="stable")
    docs, codes = docs[order], codes[order]
    several, first = _several(docs, codes)
    yield _packed(docs[several], codes[several], True)
    yield _packed(docs[~several | first], codes[~several | first], False)


def _shared(table: pa.Table) -> pa.Table:
    """``doc_id, code`` of all codes that several documents of a part have."""
    docs = np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64)
    codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.int64)
    order = np.argsort(codes, kind="stable")
    docs, codes = docs[order], codes[order]
    keep = _several(docs, codes)[0]
    return pa.table({"doc_id": docs[keep], "code": codes[keep]})


# -- the index of a part --------------------------------------------------

class RunEnds(NamedTuple):
    """Ends of the letter runs of a Burrows-Wheeler transform, by place: the
    place of a suffix, that of the one sorted before it, and their match."""
    place: np.ndarray
    before: np.ndarray
    match: np.ndarray


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    v = np.r_[text, np.zeros(7, np.uint8)].astype(np.uint64)
    for size in (1, 2, 4):
        v = v[:-size] << np.uint64(8 * size) | v[size:]
    return v


def _suffix_order(words: np.ndarray) -> np.ndarray:
    """Places of all suffixes in sorted order, by prefix doubling.  A suffix's
    rank is how many have a smaller prefix; only ties are looked at again."""
    count = len(words)
    rank, order = np.zeros(count, np.int64), np.arange(count)
    keys, size = words, 8
    while len(order):
        by = np.argsort(keys, kind="stable")
        order, keys = order[by], keys[by]
        places = np.arange(len(order))
        new = np.r_[True, keys[1:] != keys[:-1]]
        group = rank[order]
        old = np.r_[True, group[1:] != group[:-1]]
        rank[order] = group + np.maximum.accumulate(places * new) - np.maximum.accumulate(places * old)
        order = order[~(new & np.r_[new[1:], True])]
        if len(order):
            keys = rank[order] << 32 | rank[order + size]
            size *= 2
    out = np.empty(count, np.int64)
    out[rank] = np.arange(count)
    return out


def _match_lengths(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common."""
    length, left = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(left):
        differ = words[a[left] + length[left]] ^ words[b[left] + length[left]]
        length[left] += sum((differ >> np.uint64(8 * i) == 0).astype(np.int64) for i in range(8))
        left = left[differ == 0]
    return length


def index_runs(text: bytes) -> RunEnds:
    """Run-compressed index of ``text``, which ends with ``END``."""
    letters = np.frombuffer(text, np.uint8)
    words = _words(letters)
    order = _suffix_order(words)
    transform = letters[order - 1]
    ends = np.flatnonzero(transform[1:] != transform[:-1]) + 1
    place, before = order[ends], order[ends - 1]
    # The first suffix in order has none before it.
    place, before = np.r_[order[0], place], np.r_[order[0], before]
    match = np.r_[0, _match_lengths(words, place[1:], before[1:])]
    by_place = np.argsort(place)
    return RunEnds(place[by_place], before[by_place], match[by_place])


def equal_runs(index: RunEnds, count: int) -> np.ndarray:
    """For each of the text's ``count`` places one place that stands for all
    whose next ``LENGTH`` bytes are equal.

    From one run end to the next, the suffix sorted before moves along with the
    place, and the match shrinks by one byte.
    """
    own = np.repeat(np.arange(len(index.place)), np.diff(np.r_[index.place, count]))
    places = np.arange(count)
    along = places - index.place[own]
    leader = np.where(index.match[own] - along >= LENGTH, index.before[own] + along, places)
    while True:
        further = leader[leader]
        if np.array_equal(further, leader):
            return leader
        leader = further


def _first_documents(table: pa.Table) -> pa.Table:
    """``part, stretch, start, stop, first_doc``: the earliest document that has the
    runs starting from ``start`` up to ``stop`` in each stretch of a part, where
    that is earlier than the last document with this stretch."""
    texts = table["bytes"].to_pylist()
    earliest, latest = table["earliest"].to_numpy(), table["latest"].to_numpy()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    leader = equal_runs(index_runs(b"".join(texts) + END), int(sizes.sum()) + 1)
    runs = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(texts)), runs)
    start = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs)
    leader = leader[start + (np.cumsum(sizes) - sizes)[row]]
    first = np.full(int(sizes.sum()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, leader, earliest[row])
    first = first[leader]
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (first[1:] != first[:-1])])
    stop = start[np.r_[new[1:], len(row)] - 1] + 1
    row, start, first = row[new], start[new], first[new]
    keep = first < latest[row]
    return pa.table({"part": table["part"].to_numpy()[row[keep]], "stretch": table["stretch"].to_numpy()[row[keep]],
                     "start": start[keep], "stop": stop[keep], "first_doc": first[keep]})


def _spread(cut: DataFrame) -> DataFrame:
    """``cut`` with the stretches of overfull parts replaced by their single runs,
    in parts of their own.  Equal runs still share a part."""
    overfull = stage(cut.groupBy("part").agg(F.approx_count_distinct("stretch").alias("n")).where(F.col("n") > STRETCHES_PER_PART), "overfull-parts")
    found = overfull.agg(F.sum("n")).first()[0]
    if not found:
        return cut
    parts = 1 + found * (LENGTH - GROUP + 1) * LENGTH // BYTES_PER_PART

    def pieces(rows: DataFrame, runs: int) -> DataFrame:
        at = F.sequence(F.lit(0), F.octet_length("bytes") - LENGTH, F.lit(runs))
        piece = F.transform(at, lambda i: F.struct(i.alias("at"), F.substring("bytes", i + 1, F.lit(runs + LENGTH - 1)).alias("bytes")))
        return rows.select("doc_id", "start", F.explode(piece).alias("piece")).select(
            "doc_id", (F.col("start") + F.col("piece.at")).alias("start"), "piece.bytes")

    # In two steps, so that a very long stretch isn't held once per run.
    single = pieces(pieces(cut.join(overfull, "part", "left_semi"), RUNS_AT_ONCE), 1).withColumn("stretch", F.xxhash64("bytes"))
    return cut.join(overfull, "part", "left_anti").unionByName(
        single.withColumn("part", -1 - F.pmod("stretch", F.lit(parts))))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` for every row of ``docs``.

    ``kept`` are the text's remaining UTF-8 bytes, which may end inside a
    character; ``n_spans`` counts the longest removed stretches.  Repeats are
    judged on the texts as given, and never reach across documents.  A null
    text is empty.  Rows without doc_id stay whole and remove nothing; rows
    that repeat a doc_id are one document.
    """
    bounded_batches(docs.sparkSession)
    docs = keyed_text(docs)
    named = docs.where("doc_id IS NOT NULL")
    # A copy of a whole earlier text goes as a whole and is compared no further.
    known = stage(named.select("doc_id", F.sha1("text").alias("digest"), F.octet_length("text").cast("bigint").alias("size")), "texts")
    earliest = known.groupBy("digest").agg(F.min("doc_id").alias("earliest"))
    copies = stage(known.join(earliest, "digest").where("doc_id > earliest").select("doc_id", "size").distinct(), "copies")
    named = named.join(copies.select("doc_id"), "doc_id", "left_anti")
    parts = 1 + (known.agg(F.sum("size")).first()[0] or 0) // BYTES_PER_PART

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, found, waiting = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found.append(np.unique(stretches(text.encode(), parts)[2]))
                owners.append(np.full(len(found[-1]), doc_id))
                waiting += len(found[-1])
                if waiting >= STRETCHES_AT_ONCE:
                    yield from _sift(np.concatenate(owners), np.concatenate(found))
                    owners, found, waiting = [], [], 0
        if waiting:
            yield from _sift(np.concatenate(owners), np.concatenate(found))

    sifted = named.mapInArrow(codes, "part bigint, known boolean, docs binary, codes binary")
    # What is known to be shared meets no other part's text, so it is dealt out evenly.
    dealt = F.when(F.col("known"), -1 - F.pmod(F.xxhash64("docs"), F.lit(parts))).otherwise(F.col("part"))
    shared = sifted.groupBy(dealt.alias("dealt")).applyInArrow(_shared, "doc_id bigint, code bigint")
    wanted = stage(shared.groupBy("doc_id").agg(F.collect_set("code").alias("codes")), "shared-runs")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text, codes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data = text.encode()
                first, end, code = stretches(data, parts)
                keep = np.isin(code, codes.values.to_numpy())
                rows += [(c >> 32, doc_id, i, data[i:j + LENGTH - 1])
                         for c, i, j in zip(code[keep].tolist(), first[keep].tolist(), end[keep].tolist())]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4,
                                   (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["part", "doc_id", "start", "bytes"])

    cut = stage(named.join(wanted, "doc_id").select("doc_id", "text", "codes")
                .mapInArrow(cut_out, "part bigint, doc_id bigint, start bigint, bytes binary")
                .withColumn("stretch", F.xxhash64("bytes")), "stretches")
    cut = _spread(cut)
    distinct = cut.groupBy("part", "stretch", "bytes").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    found = distinct.groupBy("part").applyInArrow(
        _first_documents, "part bigint, stretch bigint, start bigint, stop bigint, first_doc bigint")
    # Within a part, 64 bits tell its stretches apart.
    spans = (cut.withColumnRenamed("start", "at").join(found, ["part", "stretch"]).where("first_doc < doc_id")
             .select("doc_id", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("stop") + LENGTH - 1).alias("stop")))
    listed = stage(spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
                   .select("doc_id", "spans.start", "spans.stop")
                   .union(copies.where(F.col("size") >= LENGTH).select("doc_id", F.array(F.lit(0).cast("bigint")), F.array("size"))), "repeats")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, stops in zip(*(c.to_pylist() for c in batch.columns)):
                data, kept, at, removed, count = text.encode(), [], 0, 0, 0
                for start, stop in zip(starts or (), stops or ()):
                    if start > at or not count:
                        kept.append(data[at:start])
                        count, at = count + 1, start
                    removed += max(0, stop - at)
                    at = max(at, stop)
                rows.append((doc_id, b"".join([*kept, data[at:]]), len(data), removed, count))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                  ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(listed, "doc_id", "left").select("doc_id", "text", "start", "stop").mapInArrow(
        remove, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
