import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cfdiflow.llm import simhash
from cfdiflow.llm.components import connected_components


def plain_fingerprint(text, k=3):
    words, now = [], ""
    for ch in text:
        if ch in " \t\n\x0b\x0c\r":
            words, now = words + [now] * bool(now), ""
        else:
            now += ch.lower() if "A" <= ch <= "Z" else ch
    words += [now] * bool(now)
    grams = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c", "a b c a b c a b c", "Ärger im ÄRGER im Haus x",
                                  "word " * 3000, "a\x1cb c\x85d e f g"])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def components(values, bits):
    left, out = set(values), {}
    while left:
        seen, work = set(), [min(left)]
        while work:
            x = work.pop()
            seen.add(x)
            near = {y for y in left - seen if (x ^ y).bit_count() <= bits}
            work += near
            seen |= near
        out |= {x: min(seen) for x in seen}
        left -= seen
    return out


def clustered(seed, n=300):
    rng = random.Random(seed)
    out = {0, (1 << 64) - 1}
    while len(out) < n:
        base = rng.getrandbits(64) if rng.random() < 0.2 else rng.choice(sorted(out))
        for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5])):
            base ^= 1 << b
        out.add(base)
    return sorted(out)


@pytest.mark.parametrize("bits", [0, 1, 3])
def test_trie_join_connects_what_brute_force_connects(bits):
    values = clustered(bits)
    found = simhash.trie_links(np.array(values, np.uint64), np.zeros(len(values), np.int64), bits)
    label = list(range(len(values)))
    for i, j in found:
        label = [label[j] if x == label[i] else x for x in label]
    want = components(values, bits)
    groups = {}
    for v, x in zip(values, label):
        groups.setdefault(x, set()).add(want[v])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want.values()))


@pytest.mark.parametrize("slice_size", [100_000, 20])
def test_links_over_partitions_and_sliced_groups(spark, monkeypatch, slice_size):
    monkeypatch.setattr(simhash, "SLICE", slice_size)
    values = clustered(7, 200)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "bits bigint")
    got = {r["node"]: r["component"] for r in connected_components(simhash.near_links(rows)).collect()}
    want = components(values, 3)
    groups = {}
    for s, v in zip(signed, values):
        groups.setdefault(got.get(s, s), set()).add(want[v])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want.values()))


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 160)] + [(5, 5), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a int, b int")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_groups_and_kept_documents_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text, "x"), (3, text.replace("w17 ", "v17 "), "y"), (9, None, "z"), (8, " ", None), (2, "Something else entirely", "k"),
            (3, text.replace("w17 ", "v17 "), "y"), (None, text, "n")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string").withColumn("bits", F.lit(1))
    got = sorted((r["doc_id"] or -1, r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, 3), (2, 2), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_without_or_with_one_doc_id_are_kept(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[4]), (None, texts[5])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r["text"] for r in kept) == texts
    assert [r["doc_id"] for r in sorted(kept, key=lambda r: r["text"])] == [None, None, 7, 7, 8, None]
