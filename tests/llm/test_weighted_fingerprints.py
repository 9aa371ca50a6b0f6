import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from cfdiflow.llm import weighted_fingerprints as wf


def jaccard(a, b):
    a, b = Counter(a.lower().split()), Counter(b.lower().split())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


@pytest.mark.parametrize("per_range", [4, 2000])
def test_likeness_estimates_generalised_jaccard(spark, monkeypatch, per_range):
    monkeypatch.setattr(wf, "DOCUMENTS_PER_RANGE", per_range)
    rng = random.Random(4)
    draw = lambda n: " ".join(f"w{int(rng.expovariate(0.03))}" for _ in range(n))
    texts = {i * 37: draw(rng.randrange(20, 300)) for i in range(60)}
    texts |= {5: None, 6: "", 7: " \n", 8: "é🎉 one", 9: "Same Text here", 10: "same text  here\n", -4: "word " * 4000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "left out", "x")],
                                 "doc_id bigint, text string, fingerprint string").repartition(3)
    got = {r["doc_id"]: r for r in wf.compare_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    errors = []
    for i, after in zip(order, [*order[1:], order[0]]):
        text, following, r = texts[i] or "", texts[after] or "", got[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["near_next"] == pytest.approx(np.mean([got[i]["fingerprint"][k:k + 4] == got[after]["fingerprint"][k:k + 4]
                                                        for k in range(0, 4 * wf.SAMPLES, 4)]))
        if text.split() and following.split():
            errors += [r["near_edited"] - jaccard(text, edited), r["near_next"] - jaccard(text, following)]
    assert len(got) == len(texts)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07
    assert got[9]["fingerprint"] == got[10]["fingerprint"] and got[5]["fingerprint"] == got[6]["fingerprint"] == got[7]["fingerprint"]


def test_one_repeated_or_no_document(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (3, "a b c d")], "doc_id bigint, text string")
    assert [(r["near_edited"], r["near_next"]) for r in wf.compare_with_edits(docs).collect()][0][1] == 1
    assert wf.compare_with_edits(docs.limit(1)).first()["near_next"] == 1
    assert wf.compare_with_edits(docs.limit(0)).count() == 0


def test_ranges_hold_equally_many_texts_whatever_their_ids(spark, monkeypatch):
    monkeypatch.setattr(wf, "DOCUMENTS_PER_RANGE", 100)
    ids = [*range(2000), 2**62, -2**62, *[7] * 500]
    docs = spark.createDataFrame([(i, f"text {n}") for n, i in enumerate(ids)], "doc_id bigint, text string").repartition(5)
    rows = wf._places(docs).collect()
    own = Counter(r["part"] for r in rows if not r["guest"])
    assert sum(own.values()) == len(ids) and max(own.values()) <= 100 and len(own) < 60
    assert Counter(r["part"] for r in rows if r["guest"]) == Counter(own.keys())
