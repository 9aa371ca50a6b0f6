"""The best documents for every item of a set of searches.

Each document is a vector of impacts: what each of its terms adds to the score
of a search.  The vectors are ordered by length and cut into buckets.  By the
Cauchy-Schwarz inequality no document of a bucket scores more for a search than
the longest vector times the search's own length, so a bucket is skipped for all
searches that already have better documents.  In the others, the highest impacts
of single terms tell which documents can still reach the score; only these are
scored, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cfdiflow.llm.frames import bounded_batches
from cfdiflow.session import stage

TOP = 10
# Searches that are answered together; their terms are sent to all tasks.
SEARCHES_AT_ONCE = 5_000
BUCKET_DOCUMENTS = 4_096
# Rounding in lengths must not skip a document that just reaches a score.
SLACK = 1 + 1e-9

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text, A-Z lower-cased."""
    return text.translate(_FOLDED).split()


def search_blocks(items: DataFrame) -> Iterator[dict[int | None, set[bytes]]]:
    """The distinct terms of every item, at about ``SEARCHES_AT_ONCE`` items a time."""
    rows = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    blocks = max(1, math.ceil(rows.count() / SEARCHES_AT_ONCE))
    for k in range(blocks):
        searches: dict[int | None, set[bytes]] = {}
        for r in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect():
            searches.setdefault(r["item_id"], set()).update(terms_of(bytes(r["text"])))
        yield {item: terms for item, terms in searches.items() if terms}


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of all documents with terms: how many there
    are, and how often each of the numbered ones occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(*[c.to_pylist() for c in batch.columns]):
                words = terms_of(text)
                if words:
                    held = Counter(map(number, words, repeat(-1)))
                    held.pop(-1, None)
                    rows.append((doc_id, len(words), list(held), list(held.values())))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n", "terms", "counts"])

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


def impact_vectors(counted: DataFrame, n_terms: int) -> DataFrame:
    """``doc_id, length, terms, impacts`` of the documents with numbered terms,
    written in order of length, the longest first; ``part`` numbers the files."""
    whole = counted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    docs, total = whole["docs"], whole["terms"]
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # A term that no document has is never looked up.
    weight = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * holders.get(t, 0) + 1))) for t in range(n_terms)], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_id, n, terms, counts = batch.columns
            ends = terms.offsets.to_numpy()[1:] - terms.offsets.to_numpy()[0]
            term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
            damping = np.array([10 + 90 * x * docs // total for x in n.to_pylist()], np.int64)
            sizes = np.diff(ends, prepend=0)
            impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(damping, sizes)))
            # No document here is without terms, so each has its own start.
            starts = np.concatenate([[0], ends])
            length = np.sqrt(np.add.reduceat(impact.astype(np.float64) ** 2, starts[:-1]))
            offsets = pa.array(starts, pa.int32())
            yield pa.record_batch([doc_id, pa.array(length, pa.float64()), pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())),
                                   pa.ListArray.from_arrays(offsets, pa.array(impact, pa.int64()))], ["doc_id", "length", "terms", "impacts"])

    vectors = counted.where(F.size("terms") > 0).mapInArrow(run, "doc_id bigint, length double, terms array<int>, impacts array<bigint>")
    order = [F.desc("length"), "doc_id"]
    return stage(vectors.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()), "impact-vectors")


class Bucket:
    """Documents of similar length, with the impacts of each term."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.doc_ids, self.lengths = doc_ids, lengths
        order = np.argsort(terms, kind="stable")
        self.rows, self.impacts = np.repeat(np.arange(len(doc_ids)), sizes)[order], impacts[order]
        found, starts = np.unique(terms[order], return_index=True)
        most = np.maximum.reduceat(self.impacts, starts)
        self.postings = {t: (a, b, m) for t, a, b, m in zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(terms)], most.tolist())}

    def search(self, terms: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least`` and their scores."""
        held = sorted((self.postings[t] for t in terms if t in self.postings), key=lambda p: -p[2])
        longest = self.lengths.max()
        # What the terms from each one on can add at most, by their highest impacts or by the vectors' length.
        rest = [*np.cumsum([p[2] for p in held][::-1])[::-1].tolist(), 0]
        rest = [min(r, math.sqrt(len(held) - i) * longest * SLACK) for i, r in enumerate(rest)]
        first = next(i for i, r in enumerate(rest) if r < least)
        score = np.zeros(len(self.doc_ids), np.int64)
        squares = np.zeros(len(self.doc_ids))
        for a, b, _ in held[:first]:
            score[self.rows[a:b]] += self.impacts[a:b]
            squares[self.rows[a:b]] += self.impacts[a:b].astype(np.float64) ** 2
        left = np.sqrt(np.maximum(self.lengths ** 2 * SLACK - squares, 0) * (len(held) - first)) * SLACK
        able = (score > 0) & (score + np.minimum(left, rest[first]) >= least)
        if not able.any():
            return self.doc_ids[:0], score[:0]
        for a, b, _ in held[first:]:
            score[self.rows[a:b]] += self.impacts[a:b]
        able &= score >= least
        return self.doc_ids[able], score[able]


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Bucket]:
    waiting: list[pa.RecordBatch] = []

    def joined() -> Bucket:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy(), np.diff(b.column(2).offsets.to_numpy()),
                  b.column(2).flatten().to_numpy(), b.column(3).flatten().to_numpy()) for b in waiting]
        return Bucket(*[np.concatenate(p) for p in zip(*parts)])

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BUCKET_DOCUMENTS:
            yield joined()
            waiting = []
    if waiting:
        yield joined()


def best_of(vectors: DataFrame, searches: list[tuple[int | None, list[int]]], least: dict[int | None, int], top: int) -> DataFrame:
    """``item_id, doc_id, score``: for every part of ``vectors`` its best
    documents for each search, of those that score at least ``least``."""
    shared = vectors.sparkSession.sparkContext.broadcast((searches, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, known = shared.value
        least = np.array([known.get(item, 1) for item, _ in searches], np.int64)
        widths = np.sqrt([len(terms) for _, terms in searches])
        best: list[list[tuple[int, int]]] = [[] for _ in searches]
        for bucket in _buckets(batches):
            for i in np.flatnonzero(widths * bucket.lengths.max() * SLACK >= least).tolist():
                ids, scores = bucket.search(searches[i][1], int(least[i]))
                if len(ids):
                    best[i] = sorted([*best[i], *zip((-scores).tolist(), ids.tolist())])[:top]
                    if len(best[i]) == top:
                        least[i] = max(least[i], -best[i][-1][0])
        rows = [(item, doc_id, -score) for (item, _), found in zip(searches, best) for score, doc_id in found]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (list(zip(*rows)) or [[]] * 3)], ["item_id", "doc_id", "score"])

    return vectors.select("doc_id", "length", "terms", "impacts").mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Returns ``item_id, rank, doc_id, score``, the highest score first and equal
    ones by doc_id; only scores above 0 count.  With N documents, L terms in all
    and n in the document, a term that df documents hold, this one tf times, adds::

        w * (1000000000 * tf div (1000 * tf + 8 * m))
        w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))),  m = 10 + 90 * n * N div L

    Each term of an item counts once.  Items with one item_id, null included, are
    one item with the terms of all.  Documents without doc_id or text are left
    out, repeated rows are documents of their own; other columns are ignored.
    """
    bounded_batches(docs.sparkSession)
    ranked = None
    for block in search_blocks(items):
        numbers = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
        searches = [(item, [numbers[t] for t in terms]) for item, terms in block.items()]
        vectors = impact_vectors(stage(count_terms(docs, numbers), "term-counts"), len(numbers))
        # The longest vectors come first: what they score spares most of the others.
        longest = stage(best_of(vectors.where("part = 0"), searches, {}, top), "longest-vectors")
        least = longest.groupBy("item_id").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") >= top)
        others = best_of(vectors.where("part > 0"), searches, {r["item_id"]: r["score"] for r in least.collect()}, top)
        found = longest.union(others)
        ranked = found if ranked is None else ranked.union(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
