import re
from collections import Counter, defaultdict

import pytest

from cfdiflow.llm import source_mix

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_targets(sizes):
    """Shares by weight 1, 2, 3, ... with the excess of full sources dealt out again."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in full]
        whole = sum(weight[s] for s in open_)
        target = {s: (left - sum(full.values())) * weight[s] / whole for s in open_}
        over = {s: 3 * sizes[s] for s, t in target.items() if t > 3 * sizes[s]}
        if not over:
            return full | target
        full |= over


def rows(spark):
    # One source holds most words, one very few; made-up names with upper case, accents and null.
    docs = [(i, "w " * (i % 40 + 1), "big") for i in range(300)] + [(1000 + i, "x\ty\x0bz z", "Élan") for i in range(30)]
    docs += [(2000, "one", "tiny"), (2001, None, "none"), (2002, "  ", "none"), (2003, "a b", None), (2003, "a b", None), (None, "c d e", "Zoo")]
    docs += [(3000 + i, "q " * 500, "Mid") for i in range(6)] + [(4000, "long " * 30_000, "far")]
    return docs, spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, source string, size int")


@pytest.mark.parametrize("slot_words", [16, 2048])
def test_every_source_gives_its_target(spark, slot_words):
    docs, table = rows(spark)
    got = [tuple(r) for r in source_mix.words_taken(table, slot_words).collect()]
    size = lambda text: len(WORD.findall(text or ""))
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += size(text)
    targets = plain_targets(sizes)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    expected = Counter((d, size(t), sizes[s], round(targets[s], 6)) for d, t, s in docs)
    assert Counter((d, n, whole, round(target, 6)) for d, n, whole, target, _ in got) == expected
    assert all(0 <= taken <= 3 * n for _, n, _, _, taken in got)
    source_of, taken = {d: s for d, _, s in docs}, Counter()
    for d, *_, n in got:
        taken[source_of[d]] += n
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sorted(map(repr, got)) == sorted(repr(tuple(r)) for r in source_mix.words_taken(table.repartition(7), slot_words).collect())


def test_slots_are_filled_without_gaps_and_evenly_mixed(spark):
    _, table = rows(spark)
    _, mixed = source_mix.mix(table, 100)
    slots = defaultdict(list)
    for r in mixed.collect():
        slots[r["slot"]].append((r["at"], r["words"], r["doc_id"]))
    assert sorted(slots) == list(range(len(slots)))
    for parts in slots.values():
        end = 0
        for at, words, _ in sorted(parts, key=lambda p: p[:2]):
            assert at == end and words > 0
            end += words
        assert end <= 100
    # Every tenth of the schedule has its share of the long document.
    of_far = [any(d == 4000 for _, _, d in slots[s]) for s in range(len(slots))]
    tenth, share = len(slots) // 10, sum(of_far) / len(slots)
    assert all(abs(sum(of_far[i * tenth:(i + 1) * tenth]) - share * tenth) <= 3 for i in range(10))


def test_empty_tables(spark):
    _, table = rows(spark)
    assert source_mix.words_taken(table.limit(0)).count() == 0
    silent = table.where("text IS NULL")
    assert [tuple(r) for r in source_mix.words_taken(silent).collect()] == [(2001, 0, 0, 0.0, 0)]
