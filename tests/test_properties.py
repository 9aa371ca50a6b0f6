"""Properties: ranking equals a brute-force ranking for any grouping, and
results do not depend on how Spark partitions the work."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cfdiflow.functions.ranking import group_row_number

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(min_value=0, max_value=10_000)),
    min_size=1, max_size=80, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, hot=st.integers(min_value=1, max_value=30), parts=st.integers(min_value=1, max_value=6))
def test_group_row_number_is_brute_force(spark, rows, hot, parts):
    df = spark.createDataFrame(rows, "key string, pos int").repartition(parts)
    got = {(r["key"], r["pos"]): r["n"] for r in group_row_number(df, ["key"], ["pos"], "n", hot).collect()}
    want = {}
    for key in {k for k, _ in rows}:
        for n, pos in enumerate(sorted(p for k, p in rows if k == key), 1):
            want[(key, pos)] = n
    assert got == want


def test_group_row_number_with_one_key_holding_a_third_of_rows(spark):
    rows = [("hot", i) for i in range(0, 3000, 3)] + [(f"k{i % 97}", i) for i in range(1, 3000, 3)] \
        + [(None, i) for i in range(2, 3000, 3)]
    df = spark.createDataFrame(rows, "key string, pos int").repartition(7)
    got = {(r["key"], r["pos"]): r["n"] for r in group_row_number(df, ["key"], ["pos"], "n", 50).collect()}
    want = {}
    for key in {k for k, _ in rows}:
        for n, pos in enumerate(sorted(p for k, p in rows if k == key), 1):
            want[(key, pos)] = n
    assert got == want
