import math
import re
from collections import Counter

import pytest

from cfdiflow.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, top=10):
    held = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    n_docs, total = len(held), sum(len(w) for _, w in held)
    df = Counter(t for _, w in held for t in set(w))
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = set()
    for item, search in wanted.items():
        scored = []
        for doc_id, words in held:
            tf, m = Counter(words), 10 + 90 * len(words) * n_docs // total
            score = sum(weight[t] * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in search if tf[t])
            if score > 0:
                scored.append((-score, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)}
    return out


def ranked(spark, docs, items):
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int")
    return [tuple(r) for r in ranked_search.rank_documents(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()]


@pytest.mark.parametrize("bucket", [7, 4096])
def test_ranking_matches_plain_scores(spark, data_dir, monkeypatch, bucket):
    monkeypatch.setattr(ranked_search, "BUCKET_DOCUMENTS", bucket)
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").select(k, "text").collect()]
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    docs += [(100_000 + i, docs[3][1]) for i in range(30)] + [(200_000 + i, docs[i][1]) for i in range(60)]
    got = ranked(spark, docs, items)
    assert len(got) == len(set(got)) and set(got) == plain_ranking(docs, items)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "!? \x7f"), (4, "Élan élan ELAN 7"), (5, "elan"), (None, "elan"), (6, "a " * 200_000 + "elan"), (7, "elan"), (8, "日本 x_y")]
    items = [(1, "ELAN élan"), (1, "7"), (2, None), (3, ""), (4, "nowhere"), (None, "日本"), (5, "Y a")]
    got = ranked(spark, docs, items)
    assert set(got) == plain_ranking(docs, items) and len(got) == len(set(got))
    assert ranked(spark, [], items) == [] and ranked(spark, docs, []) == []


def test_searches_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEARCHES_AT_ONCE", 3)
    docs = [(i, f"w{i % 7} w{i % 5} w{i}") for i in range(40)]
    items = [(i, f"w{i} w{i + 1}") for i in range(10)]
    assert set(ranked(spark, docs, items)) == plain_ranking(docs, items)
