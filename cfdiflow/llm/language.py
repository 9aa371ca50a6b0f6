"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  A group of three letters
is bound into one vector: the first letter's vector permuted twice, the
second's once, the third's not at all, multiplied.  A text's profile is the
sum of its groups' vectors, a language's prototype the sum of the profiles of
its documents; the prototype with the largest cosine names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfdiflow.llm.frames import bounded_batches

DIMENSIONS = 512
SEED = 20180101
# Symbols: 0 stands between words, 1 to 26 are a to z, further letters share
# the rest by their code point.
SYMBOLS = 64
# Documents per language from which prototypes are learnt, at most about.
LEARN_DOCUMENTS = 2_000
# Letters whose profiles are computed together.
LETTERS_AT_ONCE = 200_000
UNKNOWN = "und"
# Texts less like every language than this are taken for no language at all.
# Random letters reach about 0.05, sentences of a few words 0.08 and more.
LEAST_SCORE = 0.04


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """Symbol of every code point, for lower-cased text."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = code - 96 if 97 <= code <= 122 else 27 + code % (SYMBOLS - 27)
    return table


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    return np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))


def profiles(texts: list[str]) -> np.ndarray:
    """One profile per text, scaled to length 1; all zeros without letters."""
    table, vectors = symbol_table(), letter_vectors()
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    codes, sizes = [], []
    for text in texts:
        raw = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = np.r_[0, table[raw], 0].astype(np.int64)
        group = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        group = group[group > 0]
        codes.append(group)
        sizes.append(len(group))
    start = 0
    while start < len(texts):
        end, letters = start, 0
        while end < len(texts) and (end == start or letters + sizes[end] <= LETTERS_AT_ONCE):
            letters += sizes[end]
            end += 1
        owner = np.repeat(np.arange(end - start), sizes[start:end])
        groups, place = np.unique(np.concatenate(codes[start:end]), return_inverse=True)
        counts = np.bincount(owner * len(groups) + place, minlength=(end - start) * len(groups))
        bound = (np.roll(vectors, 2, axis=1)[groups // SYMBOLS ** 2] * np.roll(vectors, 1, axis=1)[groups // SYMBOLS % SYMBOLS]
                 * vectors[groups % SYMBOLS])
        out[start:end] = counts.reshape(end - start, -1).astype(np.float32) @ bound
        start = end
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, length, out=out, where=length > 0)


def learn_prototypes(labelled: DataFrame, per_language: int = LEARN_DOCUMENTS) -> dict[str, np.ndarray]:
    """Prototype of each language in ``labelled(doc_id, text, lang)``.

    Learns from about ``per_language`` documents of each language, drawn by a
    hash of their doc_id, or from all if there are fewer.  Rows without text or
    language are left out.
    """
    bounded_batches(labelled.sparkSession)
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    chance = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    drawn = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1_000_000)) < chance[F.col("lang")] * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, own in zip(batch.column(1).to_pylist(), profiles(batch.column(0).to_pylist())):
                total[lang] = total.get(lang, 0) + own.astype(np.float64)
        yield pa.record_batch([pa.array(list(total), pa.string()), pa.array([x.tolist() for x in total.values()],
                                                                            pa.list_(pa.float64()))], ["lang", "sums"])

    sums = (drawn.select("text", "lang").mapInArrow(run, "lang string, sums array<double>")
            .select("lang", F.posexplode("sums")).groupBy("lang", "pos").agg(F.sum("col").alias("value")))
    out = {lang: np.zeros(DIMENSIONS) for lang in counts}
    for r in sums.collect():  # languages x dimensions
        out[r["lang"]][r["pos"]] = r["value"]
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in sorted(out.items()) if v.any()}


def classify(texts: list[str | None], prototypes: dict[str, np.ndarray]) -> tuple[list[str], np.ndarray]:
    """Language and cosine, from 0 to 1, of every text; ``und`` and 0 for null
    texts, texts without letters and when no language was learnt."""
    own = profiles([t or "" for t in texts])
    if not prototypes:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    names = list(prototypes)
    cosine = own @ np.stack(list(prototypes.values())).T
    best = cosine.argmax(axis=1)
    known = own.any(axis=1)
    score = np.where(known, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
    return [names[b] if k else UNKNOWN for b, k in zip(best.tolist(), known)], score


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from its whole
    text alone.  Repeated rows are returned each; other columns are ignored."""
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, score = classify(batch.column(1).to_pylist(), prototypes)
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()), pa.array(score)],
                                  ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is in one of the
    learnt languages: texts that are null, have no letters or are less like
    every prototype than ``least`` go.  If no language was learnt, all texts with
    letters stay."""
    bounded_batches(docs.sparkSession)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not prototypes:
                yield batch.filter(pa.array([any(map(str.isalpha, t or "")) for t in batch.column(place).to_pylist()], pa.bool_()))
                continue
            langs, score = classify(batch.column(place).to_pylist(), prototypes)
            yield batch.filter(pa.array([x != UNKNOWN for x in langs]) if not least else
                               pa.array([x != UNKNOWN and s >= least for x, s in zip(langs, score)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
