"""The tree of all beginnings that conversations share.

Every distinct sequence of first turns is a node.  The turns of a conversation
stand side by side as columns, so that one ROLLUP over these columns aggregates
all beginnings at once, and ``grouping_id`` tells how many turns each has.
Longer conversations go on in further rows, which are keyed by the node that the
row before reached.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cfdiflow.llm.running import in_order, running
from cfdiflow.session import stage

# Turns in one row.
WIDTH = 8
TURNS = [f"t{i}" for i in range(WIDTH)]
# Conversations that end in one node are listed in pieces, by ranges of this many ids.
LIST_IDS = 1_000
ORDER = ["conv_id", "turn", "role", "text"]


def _cleaned(turns: DataFrame) -> DataFrame:
    return turns.where("conv_id IS NOT NULL").select(
        *[F.col(c).cast("bigint").alias(c) for c in ("conv_id", "turn")],
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` with ``place``, their place from 0 on.

    Turns are in order of ``turn``, null first, then of role and text.  A null
    role or text is empty; rows without conv_id and other columns are left out.
    """
    return running(in_order(_cleaned(turns), ORDER, ORDER), ["conv_id"], {"place": F.lit(1)}).drop("row_at")


def _rows_of_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, length, row, t0, ..., row_bytes, row_a, row_b``: the turns of
    every conversation, ``WIDTH`` to a row; one without turns has an empty row.

    A turn is told by two 64-bit hashes of its place, role and text, a beginning
    by those of its turns combined.
    """
    hashed = in_order(_cleaned(turns), ORDER, [
        "conv_id", F.xxhash64("role", "text").alias("x"), F.xxhash64("text", "role").alias("y"), F.octet_length("text").cast("bigint").alias("bytes")])
    placed = running(hashed, ["conv_id"], {"place": F.lit(1)}).select(
        "conv_id", "place", F.xxhash64("place", "x", "y").alias("a"), F.xxhash64("y", "place", "x").alias("b"), "bytes")
    if conversations is not None:
        none = F.lit(None).cast("bigint")
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"), none, none, none, none)
        placed = placed.union(ids.distinct())
    at = F.coalesce(F.floor(F.col("place") / WIDTH), F.lit(0)).cast("bigint")
    fields = [F.max(F.when(F.col("place") % WIDTH == i, F.col(c))).alias(f"{c}{i}") for i in range(WIDTH) for c in ("a", "b", "bytes")]
    rows = placed.groupBy("conv_id", at.alias("row")).agg(
        *fields, F.count("place").alias("held"), *[F.coalesce(F.bit_xor(c), F.lit(0)).alias(f"row_{c}") for c in "ab"],
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("row_bytes"))
    packed = [F.when(F.col(f"a{i}").isNotNull(), F.struct(F.col(f"a{i}").alias("a"), F.col(f"b{i}").alias("b"), F.col(f"bytes{i}").alias("bytes")))
              .alias(t) for i, t in enumerate(TURNS)]
    return stage(rows.select("conv_id", "row", "held", *packed, "row_a", "row_b", "row_bytes"), "turn-rows")


def _keyed_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each row with ``start``, the node that the row before reached: its depth
    in rows, its hashes, and the bytes up to there."""
    rows = _rows_of_turns(turns, conversations)
    full = F.col("held") == WIDTH
    long = rows.where(full | (F.col("row") > 0))
    went_on = running(in_order(long, ["conv_id", "row"], long.columns), ["conv_id"], {"bytes": F.col("row_bytes")},
                      {"a": F.col("row_a"), "b": F.col("row_b")}).drop("row_at")
    zero = F.lit(0).cast("bigint")
    first = rows.where(~full & (F.col("row") == 0)).select("*", zero.alias("bytes"), zero.alias("a"), zero.alias("b"))
    return first.unionByName(went_on).select(
        F.struct("row", "a", "b", "bytes").alias("start"), *TURNS, "conv_id", "held", "row_a", "row_b", "row_bytes")


def _combined(field: str) -> Column:
    """The hash of a node: that of its row's start with those of its turns."""
    return F.aggregate(F.array(*TURNS), F.col(f"start.{field}"), lambda x, t: x.bitwiseXOR(F.coalesce(t[field], F.lit(0))))


def _beginnings(rows: DataFrame, *totals: Column) -> DataFrame:
    """All nodes: ``depth, a, b, before``, the bytes of all texts but the last
    one, and ``totals`` over the node's conversations."""
    rolled = rows.rollup("start", *TURNS).agg(F.grouping_id().alias("id"), *totals)
    level = F.lit(WIDTH) - F.bit_count("id")
    present = F.size(F.filter(F.array(*TURNS), lambda t: t.isNotNull()))
    # Beyond a conversation's last turn, and before a row's first one, there is no further node.
    real = rolled.withColumn("level", level).where((F.col("level") == present) & ((F.col("level") > 0) | (F.col("start.row") == 0)))
    texts = F.aggregate(F.array(*TURNS), F.col("start.bytes"), lambda x, t: x + F.coalesce(t["bytes"], F.lit(0)))
    last = F.coalesce(F.get(F.array(*TURNS), F.col("level") - 1)["bytes"], F.lit(0))
    names = [c for c in rolled.columns if c not in ("start", "id", *TURNS)]
    return real.select((F.col("start.row") * WIDTH + F.col("level")).alias("depth"), _combined("a").alias("a"), _combined("b").alias("b"),
                       (texts - last).alias("before"), _last("a").alias("last_a"), _last("b").alias("last_b"), *names)


def _last(field: str) -> Column:
    return F.coalesce(F.get(F.array(*TURNS), F.col("level") - 1)[field], F.lit(0))


def _listed_ends(rows: DataFrame) -> DataFrame:
    """``a, b, depth, ends_sha256`` for every node in which conversations end:
    the digest of their ids, in ascending order and joined by commas.

    Ids are joined by ranges first; the digest then reads these pieces one
    after the other and holds none of them, as SHA-256 needs its input in order.
    """
    last = rows.groupBy("conv_id").agg(F.max_by(F.struct(
        (F.col("start.row") * WIDTH + F.col("held")).alias("depth"), F.col("start.a").bitwiseXOR(F.col("row_a")).alias("a"),
        F.col("start.b").bitwiseXOR(F.col("row_b")).alias("b")), "start.row").alias("end"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = (last.groupBy("end.a", "end.b", "end.depth", F.floor(F.col("conv_id") / LIST_IDS).alias("piece"))
              .agg(ids.alias("ids")))
    node = ["a", "b", "depth"]
    ordered = pieces.repartition(*node).sortWithinPartitions(*node, "piece").select(*node, "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*[c.to_pylist() for c in batch.columns]):
                if key == now:
                    sha.update(b",")
                else:
                    if now:
                        done.append((*now, sha.hexdigest()))
                    now, sha = key, hashlib.sha256()
                sha.update(text.encode())
            yield packed(done)
        if now:
            yield packed([(*now, sha.hexdigest())])

    def packed(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], [*node, "ends_sha256"])

    return ordered.mapInArrow(digest, "a bigint, b bigint, depth bigint, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, the smallest one that begins so; ``depth``, how many
    turns it has; ``parent_conv_id``, the same of the beginning without its last
    turn (null for depth 0); ``n_convs``, how many conversations begin so;
    ``n_children`` and ``n_leaves``, its continuations by one turn and those that
    none continues; ``saved_tokens``, the bytes of text that need not be stored
    again below it if equal beginnings are stored once; and ``ends_sha256``,
    the digest of the conversations that end there.

    Turns are in order of ``turn``, null first, then of role and text; a null
    role or text is empty, and repeated rows are turns of their own.  Rows
    without conv_id and other columns are ignored.  ``conversations(conv_id)``
    adds conversations that may have no turn.  Without any, there are no rows.

    A conversation is the smallest of its beginnings from some depth on.  Before
    that it shares its texts with a smaller one, so the bytes saved below a node
    are those that its other conversations share, less what is above the node.
    """
    rows = _keyed_rows(turns, conversations)
    nodes = stage(_beginnings(rows, F.min("conv_id").alias("conv_id")), "beginnings")
    parent = [F.col(c).bitwiseXOR(F.col(f"last_{c}")).alias(c) for c in "ab"]
    branches = nodes.groupBy("conv_id").agg(F.min_by(F.struct("depth", "before", *parent), "depth").alias("top"),
                                            F.max("depth").alias("deepest"))
    # The root is the parent of most, so it is not looked up.
    root = nodes.where("depth = 0").agg(F.min("conv_id")).first()[0]
    parents = nodes.select((F.col("depth") + 1).alias("top_depth"), F.col("a").alias("top_a"), F.col("b").alias("top_b"),
                           F.col("conv_id").alias("parent")).where("top_depth > 1")
    flat = branches.select("conv_id", "deepest", F.col("top.depth").alias("top_depth"), F.col("top.before").alias("shared"),
                           F.col("top.a").alias("top_a"), F.col("top.b").alias("top_b"))
    near = flat.where("top_depth <= 1").select("*", F.when(F.col("top_depth") == 1, F.lit(root)).cast("bigint").alias("parent"))
    far = flat.where("top_depth > 1").join(parents, ["top_depth", "top_a", "top_b"], "left")
    branches = stage(near.unionByName(far).drop("top_a", "top_b"), "branches")

    children = branches.where("top_depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("top_depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("branched"))
    # A leaf is where its smallest conversation ends and no other one goes on.
    ends = branches.select("conv_id", "shared", F.col("deepest").alias("depth")).join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "shared", F.col("branched").isNull().cast("bigint").alias("leaf"))
    whole = rows.groupBy("conv_id").agg(F.sum("row_bytes").alias("whole"))
    shares = whole.join(ends, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "whole").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = _beginnings(rows.join(shares, "conv_id"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                       F.sum("shared").alias("all_shared"), F.sum("leaf").alias("n_leaves"))
    joined = (sums.join(branches, "conv_id").join(children, ["conv_id", "depth"], "left")
              .join(_listed_ends(rows), ["a", "b", "depth"], "left"))
    saved = F.col("all_shared") - F.col("shared") - (F.col("n_convs") - 1) * F.col("before")
    return joined.select(
        "conv_id", "depth", F.when(F.col("depth") > F.col("top_depth"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs", (F.coalesce("branched", F.lit(0)) + (F.col("deepest") > F.col("depth")).cast("bigint")).alias("n_children"),
        "n_leaves", saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
