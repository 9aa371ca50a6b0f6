"""Near-duplicate documents by SimHash fingerprints and a binary trie join.

A document's fingerprint has 64 bits; each is set if it is set in over half
of the hashes of the document's word shingles.  Documents link when their
fingerprints differ in few bits.  All linked pairs are found by walking a
binary trie of the fingerprints against itself: a pair of nodes carries the
bits in which their prefixes differ and is dropped once these exceed the
allowed number.

Fingerprints within ``d`` bits agree on at least one of ``d + 1`` blocks of
bits.  Spark therefore deals them out once per block, by the block's value,
and a task joins the trie below that value only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfdiflow.llm.components import connected_components
from cfdiflow.llm.frames import bounded_batches, keyed_text, text_batches
from cfdiflow.session import stage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints below one block value that a single task joins; larger groups
# are cut into slices, each pair of which is a task's work.
SLICE = 100_000
# Pairs of trie nodes that are expanded at once.
FRONTIER = 1 << 20


# -- fingerprints ---------------------------------------------------------

def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of one text; 0 if it has no words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Repeated shingles count as often as they occur.  A text with fewer words
    than a shingle has its whole word sequence as the only shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(line, HASH_SEED)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    starts = (ends - size)[:len(words) - shingle_words + 1].tolist()
    hashes = np.fromiter((digest(line[i:j], HASH_SEED) for i, j in zip(starts, ends[shingle_words - 1:].tolist())),
                         np.uint64, len(starts))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` for every row of ``docs``; bits is the fingerprint as a
    signed 64-bit number.  A null text counts as empty."""
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_batches(batches):
            bits = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([ids, pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return keyed_text(docs).mapInArrow(run, "doc_id bigint, bits bigint")


# -- trie join ------------------------------------------------------------

def trie_links(values: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect all ``values`` of a group within ``max_bits`` bits.

    ``values`` are distinct 64-bit fingerprints in ascending order inside
    ``groups``, whose equal numbers stand together.  Returns rows
    ``(index, index)``, at most one per value: a spanning forest of all linked
    pairs, so that large groups of near copies don't yield every pair.
    """
    n = len(values)
    edges = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if n else np.zeros(0, np.int64)
    ends = np.r_[edges[1:], n]
    label = np.arange(n)
    wide = ends - edges >= 2
    lo, hi = edges[wide], ends[wide]
    work = [(63, lo, hi, lo, hi, np.zeros(len(lo), np.int8))] if len(lo) else []
    while work:
        bit, alo, ahi, blo, bhi, diff = work.pop()
        if len(alo) > FRONTIER:
            half = len(alo) // 2
            work += [(bit, *(x[half:] for x in (alo, ahi, blo, bhi, diff))),
                     (bit, *(x[:half] for x in (alo, ahi, blo, bhi, diff)))]
            continue
        single = (ahi - alo == 1) & (bhi - blo == 1)
        if single.any():
            i, j = alo[single], blo[single]
            near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
            label = _merge(label, i[near], j[near])
            alo, ahi, blo, bhi, diff = (x[~single] for x in (alo, ahi, blo, bhi, diff))
        # Nothing new can come of two nodes whose leaves all have one label.
        run = np.cumsum(np.r_[True, label[1:] != label[:-1]])
        known = (run[alo] == run[ahi - 1]) & (run[blo] == run[bhi - 1]) & (label[alo] == label[blo])
        if known.any():
            alo, ahi, blo, bhi, diff = (x[~known] for x in (alo, ahi, blo, bhi, diff))
        if not len(alo) or bit < 0:
            continue
        ones = np.r_[0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        amid, bmid = ahi - (ones[ahi] - ones[alo]), bhi - (ones[bhi] - ones[blo])
        same = alo == blo
        pairs = [(alo, amid, blo, bmid, diff, None), (amid, ahi, bmid, bhi, diff, None),
                 (alo, amid, bmid, bhi, diff + 1, None), (amid, ahi, blo, bmid, diff + 1, ~same)]
        kept = []
        for p, q, r, s, d, only in pairs:
            keep = (q > p) & (s > r) & (d <= max_bits)
            keep = keep if only is None else keep & only
            kept.append([x[keep] for x in (p, q, r, s, d)])
        work.append((bit - 1, *(np.concatenate(x) for x in zip(*kept))))
    own = np.flatnonzero(label != np.arange(n))
    return np.stack([own, label[own]], axis=1)


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after joining the components of ``i`` and ``j`` pairwise."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            break
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent = up
        label = parent[label]
    return label


def _join_blocks(max_bits: int):
    def links(table: pa.Table) -> pa.RecordBatch:
        values = table["bits"].to_numpy().view(np.uint64)
        group = table["place"].to_numpy()
        order = np.lexsort((values, group))
        values, group = values[order], group[order]
        found = trie_links(values, group, max_bits)
        signed = values.view(np.int64)
        return pa.record_batch([pa.array(signed[found[:, 0]]), pa.array(signed[found[:, 1]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by place: all but the last place of what has been
        # read are whole and can be joined.
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < 2 * SLICE:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            place = table["place"].to_numpy()
            whole = int(np.searchsorted(place, place[-1]))
            if whole:
                yield links(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                rows = table.num_rows - whole
        if rows:
            yield links(pa.Table.from_batches(held).combine_chunks())

    return run


def near_links(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``bits`` within ``max_bits``.

    A value of a block shared by more than ``SLICE`` fingerprints is cut into
    slices, and every two of them meet in a task of their own.
    """
    blocks = max_bits + 1
    width = 64 // blocks
    cuts = [(i * width, width if i < max_bits else 64 - i * width) for i in range(blocks)]
    dealt = bits.select("bits").distinct().select("bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"),
                 F.shiftrightunsigned("bits", at).bitwiseAND(F.lit((1 << size) - 1)).alias("value"))
        for i, (at, size) in enumerate(cuts)])).alias("k")).select("bits", "k.block", "k.value")
    large = (dealt.groupBy("block", "value").count().where(F.col("count") > SLICE)
             .select("block", "value", F.ceil(F.col("count") * 2 / SLICE).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("bits"), F.col("slices")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("slices") - 1), lambda s: s != F.col("own"))
    met = F.transform(others, lambda s: F.least(s, F.col("own")) * F.col("slices") + F.greatest(s, F.col("own")))
    placed = (dealt.join(large, ["block", "value"], "left").withColumn("own", own)
              .withColumn("pair", F.explode(F.when(F.col("slices").isNull(), F.array(F.lit(0))).otherwise(met)))
              .select("bits", F.xxhash64("block", "value", "pair").alias("place")))
    bounded = placed.repartition("place").sortWithinPartitions("place")
    return bounded.mapInArrow(_join_blocks(max_bits), "a bigint, b bigint")


# -- operations -----------------------------------------------------------

def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps.

    Returns ``doc_id, fingerprint, component_id`` for every row of ``docs``:
    the fingerprint as 16 lower-case hexadecimal digits and the smallest
    doc_id of the group, the document's own included.  Texts without words,
    null ones included, have fingerprint zero and are grouped by it like any
    others.  Repeated rows are returned as often as they occur; a null doc_id
    is grouped too, but never names a group that has another.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    labels = connected_components(near_links(prints, max_bits))
    named = (prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
             .join(labels.withColumnRenamed("node", "bits"), "bits", "left")
             .withColumn("component", F.coalesce("component", "bits")))
    groups = named.groupBy("component").agg(F.min("first").alias("component_id"))
    owner = named.join(groups, "component").select("bits", "component_id")
    return prints.join(owner, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each group of :func:`near_duplicates`: one with the
    smallest doc_id, or any if none has a doc_id.  Columns stay as they are.
    Rows are told apart by a key of their own, so different texts that share a
    doc_id, or have none, are all kept."""
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    prints = stage(fingerprints(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words)
                   .withColumnRenamed("doc_id", "_row"), "fingerprints")
    labels = connected_components(near_links(prints, max_bits)).withColumnRenamed("node", "bits")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    firsts = prints.join(rows.select("_row", "doc_id"), "_row").groupBy("bits").agg(F.min(rank).alias("first"))
    kept = (firsts.join(labels, "bits", "left").groupBy(F.coalesce("component", "bits").alias("component"))
            .agg(F.min("first").alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
