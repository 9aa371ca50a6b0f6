"""Mix the documents of several sources in given proportions.

The mix is a schedule of slots with equally many words.  Golden-ratio points,
mapped through the sources' cumulative shares, say which source fills each slot,
so that every stretch of the schedule already has the right proportions.  The
documents of a source stand in shuffled order, one after the other and again
from the start where it is repeated; its n-th slot takes the n-th block of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfdiflow.llm.running import in_order, running
from cfdiflow.session import stage

WORD = r"[^\x20\x09-\x0D]+"
# Sources weigh this much, by their place in order of name and starting over after the last.
WEIGHTS = (1, 2, 3)
# A source is repeated this many times at most.
MOST_REPEATS = 3
SLOT_WORDS = 2_048
# Parts into which the points are cut to find their source.
CELLS = 1_000
GOLDEN = (math.sqrt(5) - 1) / 2
WIDE = "decimal(38,0)"


def measured(docs: DataFrame) -> DataFrame:
    """``source, doc_id, size``: the number of words of every document, in
    shuffled order within each source.  A null text has none."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("bigint").alias("size"))
    shuffled = F.xxhash64(F.lit("mix"), "doc_id")
    return in_order(rows, ["source", shuffled, "doc_id", "size"], ["source", "doc_id", "size"])


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target, quota``: how many words the mix takes of
    each source in ``sizes(source, size)``, as a share and rounded.

    All sources together give as many words as they have.  One that would have
    to be repeated too often stops there, and the others share the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = running(in_order(totals, [F.col("source").asc_nulls_last()], totals.columns), [], {"place": F.lit(1)})
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int"))
    sources = stage(ordered.select("source", "source_size", weight.cast("double").alias("weight")), "sources")
    most = F.col("source_size") * MOST_REPEATS
    full = F.lit(False)
    while True:
        # One more source at least is full after each round but the last.
        state = sources.agg(F.sum(F.when(full, most).otherwise(0)).alias("fixed"), F.sum("source_size").alias("whole"),
                            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"), F.count(F.when(full, 1)).alias("n_full")).first()
        share = (state["whole"] - state["fixed"]) / state["weight"] if state["weight"] else 0.0
        now_full = full | (F.col("weight") * share > most)
        if sources.where(now_full).count() == state["n_full"]:
            break
        full = now_full
    target = F.when(full, most.cast("double")).otherwise(F.col("weight") * share)
    return sources.select("source", "source_size", target.alias("target"), F.round(target).cast("bigint").alias("quota"))


def _step(slots: int) -> int:
    """A number near the golden share of ``slots`` without a common divisor, so
    that its multiples, modulo ``slots``, meet every point once."""
    step = max(1, round(slots * GOLDEN))
    while math.gcd(step, slots) > 1:
        step += 1
    return step


def schedule(targets: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """``slot, source, nth``: the source of every slot and which of its slots it is."""
    needed = targets.where("quota > 0").select("source", F.ceil(F.col("quota") / slot_words).alias("slots"))
    shares = stage(running(in_order(needed, ["source"], needed.columns), [], {"first": F.col("slots")}), "shares")
    total = shares.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    width = max(1, math.ceil(total / CELLS))
    cells = F.sequence(F.floor(F.col("first") / width), F.floor((F.col("first") + F.col("slots") - 1) / width))
    shares = shares.select("source", "first", "slots", F.explode(cells).alias("cell"))
    point = F.pmod(F.col("id").cast(WIDE) * F.lit(_step(max(1, total))).cast(WIDE), F.lit(max(1, total)).cast(WIDE)).cast("bigint")
    points = targets.sparkSession.range(total).select(F.col("id").alias("slot"), point.alias("point"))
    dealt = points.withColumn("cell", F.floor(F.col("point") / width)).join(shares, "cell").where("point >= first AND point < first + slots")
    return running(in_order(dealt, ["source", "slot"], ["source", "slot"]), ["source"], {"nth": F.lit(1)}).select("slot", "source", "nth")


def _pieces(placed: DataFrame, slot_words: int) -> DataFrame:
    """The stretches of every document that lie in one block of its source."""
    repeats = placed.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)))).withColumn(
        "begin", F.col("turn") * F.col("source_size") + F.col("start")).withColumn(
        "end", F.least(F.col("begin") + F.col("size"), "quota")).where("begin < end")
    blocks = F.sequence(F.floor(F.col("begin") / slot_words), F.floor((F.col("end") - 1) / slot_words))
    cut = repeats.withColumn("nth", F.explode(blocks))
    first = F.greatest("begin", F.col("nth") * slot_words)
    last = F.least("end", (F.col("nth") + 1) * slot_words)
    return cut.select("row_at", "doc_id", "source", "nth", (first - F.col("nth") * slot_words).alias("at"),
                      (first - F.col("begin")).alias("first_word"), (last - first).alias("words"))


def mix(docs: DataFrame, slot_words: int = SLOT_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix all of ``docs(doc_id, text, source)``.

    Returns two tables.  The documents: ``row_at, doc_id, source, size,
    source_size, target``.  The mix: ``slot, at, row_at, doc_id, first_word,
    words``, so many words of a document from one on, at a place in a slot;
    read in order of ``slot`` and ``at`` it is the mixed text.  The same rows
    give the same mix.

    Null is a source of its own, the last one.  Repeated rows are documents of
    their own and take turns; other columns are ignored.
    """
    rows = measured(docs)
    targets = stage(source_targets(rows), "targets")
    placed = running(rows, ["source"], {"start": F.col("size")})
    known = targets.withColumnRenamed("source", "name")
    placed = stage(placed.join(known, placed["source"].eqNullSafe(known["name"])).drop("name"), "placed")
    pieces = _pieces(placed, slot_words)
    slots = schedule(targets, slot_words).select("slot", F.col("source").alias("name"), F.col("nth").alias("number"))
    mixed = pieces.join(slots, pieces["source"].eqNullSafe(slots["name"]) & (pieces["nth"] == slots["number"]))
    return (placed.select("row_at", "doc_id", "source", "size", "source_size", "target"),
            mixed.select("slot", "at", "row_at", "doc_id", "first_word", "words"))


def words_taken(docs: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``:
    how many of its words the mix has, repeats counted."""
    documents, mixed = mix(docs, slot_words)
    taken = mixed.groupBy("row_at").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row_at", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
