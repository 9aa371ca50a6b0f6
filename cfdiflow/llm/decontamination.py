"""Find training documents that contain benchmark items.

The test items form a BM25 inverted index.  Every passage of every document is
a query; block-max WAND finds all items whose score reaches a threshold
without scoring the others.  A found item counts as leaked only if both its
question and its answer occur in the document around that passage.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfdiflow.llm.frames import bounded_batches, keyed_text, text_batches

# Items are indexed in pieces of so many words; a passage has twice as many and
# starts at every multiple, so that each stretch of text as long as a piece
# lies whole in some passage.
PIECE_WORDS = 48
# Share of a piece's own BM25 score that a passage must reach.
LEAST_SCORE = 0.6
SHINGLE_WORDS = 5
# Shorter items also stand in texts that have nothing to do with them, so they are not sought.
LEAST_WORDS = SHINGLE_WORDS
LEAST_OVERLAP = 0.8
K1, B = 1.2, 0.75
# Neighbouring pieces for which the index keeps each term's highest weight.
BLOCK_PIECES = 8
# Items in one index, which is broadcast; larger benchmarks take several.
ITEMS_PER_INDEX = 2_000

_PUNCTUATION = bytes(32 if not chr(b).isalnum() and b < 128 else b for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-cased words in UTF-8, cut at ASCII punctuation and white space."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_PUNCTUATION).split()


def shingles(words: list[bytes]) -> set[bytes]:
    """Runs of five words; a shorter text is one run."""
    return {b" ".join(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))} if words else set()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words up to the last question mark and those after it; without one, or
    with nothing after it, the two halves of the text."""
    head, mark, tail = text.rpartition("?")
    question, answer = words_of(head), words_of(tail)
    if mark and question and answer:
        return question, answer
    words = words_of(text)
    half = (len(words) + 1) // 2
    return words[:half], words[half:]


class ItemIndex:
    """BM25 inverted index of test items with block maxima."""

    def __init__(self, items: list[tuple[int, str]], least_words: int = LEAST_WORDS):
        self.items = []
        self.pieces: list[int] = []  # the item of each indexed piece
        bags = []
        for item_id, text in items:
            words = words_of(text)
            if len(words) < max(1, least_words):
                continue
            question, answer = question_and_answer(text)
            self.items.append((item_id, shingles(question), shingles(answer), len(words)))
            count = math.ceil(len(words) / PIECE_WORDS)
            for i in range(count):
                bags.append(Counter(words[len(words) * i // count:len(words) * (i + 1) // count]))
                self.pieces.append(len(self.items) - 1)
        holders = Counter(t for bag in bags for t in bag)
        mean = sum(sum(b.values()) for b in bags) / max(1, len(bags))
        self.term_ids = {t: i for i, t in enumerate(holders)}
        self.postings: list[tuple[list[int], list[float]]] = [([], []) for _ in holders]
        # Highest weight of every term in every block; the last row is for
        # words that no item has.
        self.block_most = np.zeros((len(holders) + 1, -(-len(bags) // BLOCK_PIECES)), np.float32)
        for i, bag in enumerate(bags):
            norm = K1 * (1 - B + B * sum(bag.values()) / mean)
            part = {t: math.log(1 + (len(bags) - holders[t] + 0.5) / (holders[t] + 0.5)) * n * (K1 + 1) / (n + norm)
                    for t, n in bag.items()}
            whole = sum(part.values())
            for t, x in part.items():  # as shares of the piece's own score
                term = self.term_ids[t]
                self.postings[term][0].append(i)
                self.postings[term][1].append(x / whole)
                most = self.block_most[term]
                most[i // BLOCK_PIECES] = max(most[i // BLOCK_PIECES], x / whole)

    def search(self, terms: np.ndarray, least: float) -> list[tuple[int, float]]:
        """All pieces that score at least ``least`` for a passage's distinct terms.

        Blocks that can't reach the threshold with the terms' maxima in them
        are skipped.  In the others, cursors are kept in order of the piece at
        which they stand; the pivot is the first at which the maxima add up to
        the threshold, and only pivots are scored.
        """
        least -= 1e-5
        maxima = self.block_most[terms]
        found = []
        for block in np.flatnonzero(maxima.sum(axis=0) >= least).tolist():
            start, end = block * BLOCK_PIECES, (block + 1) * BLOCK_PIECES
            cursors = []
            for t, most in zip(terms.tolist(), maxima[:, block].tolist()):
                if most:
                    at, weight = self.postings[t]
                    i = bisect_left(at, start)
                    cursors.append([at[i], i, at, weight, most])
            while True:
                cursors.sort(key=lambda c: c[0])
                bound, pivot = 0.0, None
                for c in cursors:
                    bound += c[4]
                    if bound >= least:
                        pivot = c[0]
                        break
                if pivot is None:
                    break
                if cursors[0][0] == pivot:
                    score = sum(c[3][c[1]] for c in cursors if c[0] == pivot)
                    if score >= least:
                        found.append((pivot, score))
                    pivot += 1
                for c in cursors:
                    if c[0] < pivot:
                        c[1] = bisect_left(c[2], pivot, c[1])
                        c[0] = c[2][c[1]] if c[1] < len(c[2]) else end
                cursors = [c for c in cursors if c[0] < end]
        return found

    def leaks(self, text: str, least: float = LEAST_SCORE, overlap: float = LEAST_OVERLAP) -> dict[int, tuple]:
        """Items found in ``text``: item_id to (score, question share, answer
        share, first word of the passage), the best passage of each."""
        words = words_of(text)
        if not words or not self.items:
            return {}
        terms = np.fromiter(map(self.term_ids.get, words, repeat(-1)), np.int64, len(words))
        # A passage is two neighbouring stretches; the last one may be short.
        starts = np.arange(0, len(words), PIECE_WORDS)
        most = np.add.reduceat(self.block_most[terms], starts, axis=0)
        most[:-1] += most[1:]
        out: dict[int, tuple] = {}
        for i in starts[most.max(axis=1) >= least - 1e-4].tolist():
            for piece, score in self.search(np.unique(terms[i:i + 2 * PIECE_WORDS]), least):
                item_id, question, answer, size = self.items[self.pieces[piece]]
                around = words[max(0, i - size):i + 2 * PIECE_WORDS + size]
                near, line = shingles(around), b" " + b" ".join(around) + b" "
                # Parts shorter than a run of five words are sought as they stand.
                share = [sum(s in near or b" " + s + b" " in line for s in part) / len(part) if part else 1.0
                         for part in (question, answer)]
                if min(share) >= overlap and (item_id not in out or out[item_id][0] < score):
                    out[item_id] = (score, *share, i)
        return out


def item_indexes(benchmark: DataFrame, least_words: int = LEAST_WORDS) -> list[Broadcast]:
    """Indexes that together hold every item of ``benchmark(item_id, text)``
    with ``least_words`` words, each of about ``ITEMS_PER_INDEX`` items."""
    rows = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text IS NOT NULL")
    blocks = max(1, math.ceil(rows.count() / ITEMS_PER_INDEX))
    share = benchmark.sparkSession.sparkContext.broadcast
    return [share(ItemIndex([(r["item_id"], r["text"]) for r in rows.where(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id").collect()], least_words)) for k in range(blocks)]


def short_items(benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``benchmark`` that are too short to be sought, null and
    empty ones included."""
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    return benchmark.where(F.size(F.filter(F.split(spaced, " "), lambda w: w != "")) < least_words)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row for every document and benchmark item that it contains.

    Returns ``doc_id, item_id, score, question_overlap, answer_overlap,
    first_word``: the best passage's share of the item's BM25 score, the shares
    of the question's and the answer's five-word runs found there, and where it
    starts, in words.  Documents without leaks, null texts included, give no
    row; repeated rows give a row each; other columns are ignored.  Items of
    fewer than ``least_words`` words are not sought (see :func:`short_items`).
    """
    bounded_batches(docs.sparkSession)
    rows = keyed_text(docs)
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
    indexes = item_indexes(benchmark, least_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_batches(batches):
            found = [(d, item, *what) for d, t in zip(ids.to_pylist(), texts)
                     for index in indexes for item, what in index.value.leaks(t).items()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 6, kinds)], names)

    return rows.mapInArrow(run, "doc_id bigint, item_id bigint, score double, question_overlap double, "
                                "answer_overlap double, first_word bigint")


def drop_leaking(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that contain no item of
    ``least_words`` words or more."""
    bounded_batches(docs.sparkSession)
    place = docs.columns.index("text")
    indexes = item_indexes(benchmark, least_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [not any(index.value.leaks(t or "") for index in indexes) for t in batch.column(place).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
