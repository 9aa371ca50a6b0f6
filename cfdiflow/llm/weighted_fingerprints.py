"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur.  For every
sample, each word draws numbers r and c from a gamma distribution and b from
the unit interval, all fixed by the word and the sample.  With weight w, let::

    t = floor(log(w) / r + b),   a = c * exp(-r * (t - b + 1))

The word of smallest a, with its t, is the sample.  Two documents draw the
same sample with a probability equal to the generalised Jaccard similarity of
their weights, the sum of the smaller over the sum of the larger ones.

All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cfdiflow.llm.running import SLICE_BITS, in_order

SAMPLES = 64
# Steps in which the gamma distribution is tabulated for r and for c.
STEPS_R, STEPS_C = 256, 1024
# A sample keeps so many bits of the word and its t, written as 4 digits.
SAMPLE_BITS = 16
# Documents that one window sorts to find each one's successor.
DOCUMENTS_PER_RANGE = 2_000
# A word and its repeats in a line of sorted words.
RUN = r"(\S++)(?: \1(?!\S))*+"


def gamma_quantiles(steps: int) -> list[float]:
    """Quantiles of the gamma distribution of shape 2 and scale 1 in the middle
    of each step, by bisection of its distribution 1 - exp(-x)(1 + x)."""
    out = []
    for i in range(steps):
        low, high = 0.0, 40.0
        for _ in range(50):
            mid = (low + high) / 2
            low, high = (mid, high) if 1 - math.exp(-mid) * (1 + mid) < (i + 0.5) / steps else (low, mid)
        out.append(low)
    return out


def word_weights(text: Column) -> Column:
    """``text``'s distinct words in lower case, each followed by its repeats."""
    words = F.sort_array(F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " "))
    return F.regexp_extract_all(F.array_join(words, " "), F.lit(RUN), F.lit(0))


def _constants(values: list[float]) -> Column:
    """An array that the optimizer turns into one literal; as an array of
    literals it would be thousands of expressions in every sample."""
    return F.split(F.lit(",".join(f"{x:.5g}" for x in values)), ",").cast("array<double>")


def samples(word: Column, log_weight: Column, count: int) -> list[Column]:
    """Aggregates that pick each sample from the words of a document.

    The smallest ``a`` wins; it is kept, as its logarithm, in the high bits of
    a number whose low bits name the word and its t.
    """
    r_values = _constants(gamma_quantiles(STEPS_R))
    log_c_values = _constants([math.log(x) for x in gamma_quantiles(STEPS_C)])
    out = []
    for i in range(count):
        drawn = F.xxhash64(word, F.lit(i))
        r = F.get(r_values, drawn.bitwiseAND(STEPS_R - 1).cast("int"))
        log_c = F.get(log_c_values, F.shiftright(drawn, 10).bitwiseAND(STEPS_C - 1).cast("int"))
        b = F.shiftright(drawn, 23).bitwiseAND((1 << 20) - 1) / F.lit(float(1 << 20))
        t = F.floor(log_weight / r + b)
        log_a = log_c - r * (t - b + 1)
        name = (F.shiftrightunsigned(drawn, 44) + t).bitwiseAND((1 << SAMPLE_BITS) - 1)
        key = F.shiftleft(((log_a + 128) * (1 << 38)).cast("bigint"), SAMPLE_BITS).bitwiseOR(name)
        out.append(F.min(key).alias(f"s{i}"))
    return out


def _places(docs: DataFrame) -> DataFrame:
    """Where each text stands in descending order of doc_id, in ranges of equally many.

    Returns ``doc_id, mark, row_at, part, guest`` for every different text of a
    doc_id, told by its hash ``mark``.  The text that follows the last one of a
    range is in that range too, as its guest; the first text follows the last.
    """
    keys = docs.select("doc_id", F.xxhash64("text").alias("mark")).distinct()
    # Ids may be clustered, so ranges are cut by row: each is named by its first one.
    ordered = in_order(keys, [F.desc("doc_id"), "mark"], ["doc_id", "mark"])
    into_range = F.col("row_at").bitwiseAND((1 << SLICE_BITS) - 1) % DOCUMENTS_PER_RANGE
    ranged = ordered.withColumn("part", F.col("row_at") - into_range)
    # One row per range.
    before = F.coalesce(F.lag("part").over(Window.orderBy("part")), F.max("part").over(Window.partitionBy()))
    guests = ranged.where("row_at = part").withColumn("part", before)
    return ranged.withColumn("guest", F.lit(False)).union(guests.withColumn("guest", F.lit(True)))


def compare_with_edits(docs: DataFrame, count: int = SAMPLES) -> DataFrame:
    """Fingerprint every document and an edited text, and compare them.

    The edited text has its last ``floor(n / 2)`` characters replaced by the
    first as many of the next document, in descending order of doc_id; the
    first follows the last.  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``: the last two are
    the shares of samples that the document has in common with its edited text
    and with the next document.

    Null texts are empty; texts without words share one fingerprint.  Rows
    that repeat a doc_id follow each other; rows without one are left out;
    other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    keyed = docs.withColumn("mark", F.xxhash64("text"))
    # The hint keeps the table of places, which grows with the documents, from being broadcast.
    rows = keyed.join(_places(docs).hint("shuffle_hash"), ["doc_id", "mark"])
    order = Window.partitionBy("part").orderBy("guest", "row_at", "text")
    placed = rows.select("*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text"),
                         F.lag("guest", 1, False).over(order).alias("after_guest")).where("NOT after_guest")
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.left("text", size - half), F.left(F.coalesce("next_text", F.lit("")), half))
    both = placed.select("part", "place", "doc_id", "guest", size.cast("bigint").alias("n_chars"), "text", edited.alias("edited"))
    texts = both.select("part", "place", "doc_id", "guest", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        F.posexplode(F.when(F.col("guest"), F.array("text")).otherwise(F.array("text", "edited"))).alias("version", "own"))
    keys = ["part", "place", "version", "doc_id", "guest", "n_chars", "edited_sha256"]
    runs = texts.select(*keys, F.explode_outer(word_weights(F.col("own"))).alias("run"))
    word = F.substring_index("run", " ", 1)
    weighted = runs.select(*keys, F.xxhash64(word).alias("word"), F.log(
        (F.octet_length("run") + 1) / (F.octet_length(word) + 1)).alias("log_weight"))
    picked = weighted.groupBy(*keys).agg(*samples(F.col("word"), F.coalesce("log_weight", F.lit(0.0)), count))
    low_bits = F.array(*[F.col(f"s{i}").bitwiseAND((1 << SAMPLE_BITS) - 1).cast("int") for i in range(count)])
    prints = picked.select(*keys, low_bits.alias("own"))
    # A document's edited text comes right after it, then the next document.
    along = Window.partitionBy("part").orderBy("place", "version")
    told = prints.select("*", F.lead("own", 1).over(along).alias("edited"), F.lead("own", 2).over(along).alias("next"))

    def written(values: str) -> Column:
        return F.array_join(F.transform(values, lambda x: F.lpad(F.lower(F.hex(x)), SAMPLE_BITS // 4, "0")), "")

    def likeness(other: str) -> Column:
        same = F.zip_with("own", other, lambda x, y: x == y)
        return F.size(F.filter(same, lambda x: x)) / F.lit(float(count))

    return told.where("version = 0 AND NOT guest").select(
        "doc_id", "n_chars", "edited_sha256", written("own").alias("fingerprint"), written("edited").alias("edited_fingerprint"),
        likeness("edited").alias("near_edited"), likeness("next").alias("near_next"))
