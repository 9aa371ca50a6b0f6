import random
from collections import Counter

import numpy as np
import pytest

from cfdiflow.llm import decontamination as dc


def sentence(rng, n):
    return " ".join(f"{rng.choice('abcdefgh')}{int(rng.expovariate(0.02))}" for _ in range(n))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(3)
    made = [(i, sentence(rng, rng.choice([12, 30, 45, 130])) + "? " + sentence(rng, rng.choice([1, 4, 20]))) for i in range(60)]
    return [*made, (100, "Short one"), (101, ""), (102, "?!"), (103, "Dup item with seven words in it"), (104, "Dup item with seven words in it")]


def test_search_finds_what_scoring_everything_finds(items):
    index, rng = dc.ItemIndex(items), random.Random(5)
    for least in (0.05, 0.2, 0.6):
        for _ in range(60):
            item = dc.words_of(rng.choice(items)[1]) or [b"x"]
            words = rng.choices(item, k=30) + sentence(rng, 40).encode().split()
            terms = np.unique([index.term_ids.get(w, -1) for w in words])
            scores = Counter()
            for t in terms[terms >= 0].tolist():
                for piece, weight in zip(*index.postings[t]):
                    scores[piece] += weight
            got = dict(index.search(terms, least))
            sure = {p for p, s in scores.items() if s >= least}
            assert sure <= set(got) and all(scores[p] >= least - 1e-4 for p in got)
            assert all(got[p] == pytest.approx(scores[p]) for p in got)


def test_documents_with_items_are_found_and_dropped(spark, items):
    rng, text = random.Random(8), dict(items)
    noise = [sentence(rng, 200) for _ in range(30)]
    rows = [(i, f"{a} {text[i]}, {b}".upper() if i % 2 else f"{a}\n{text[i]}", "s") for i, (a, b) in enumerate(zip(noise, noise[1:]))]
    question = text[1].split("?")[0]
    rows += [(50, noise[0], None), (51, None, "s"), (52, "", "s"), (53, f"{noise[1]} {question} {noise[2]}", "s"),
             (54, "It says: dup item, with seven words in it!", "s"), (0, rows[0][1], "s"), (55, sentence(rng, 50_000) + " " + text[7], "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame([*items, (None, "a null key"), (200, None)], "item_id bigint, text string")
    found = Counter((r["doc_id"], r["item_id"]) for r in dc.find_leaks(docs, benchmark).collect())
    assert found == Counter({(i, i): 1 + (i == 0) for i in range(29)} | {(54, 103): 1, (54, 104): 1, (55, 7): 1})
    kept = dc.drop_leaking(docs, benchmark)
    assert kept.schema == docs.schema and sorted(r["doc_id"] for r in kept.collect()) == [50, 51, 52, 53]
    assert dc.find_leaks(docs.limit(0), benchmark).count() == 0
    assert dc.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert dc.drop_leaking(docs, benchmark.limit(0)).count() == docs.count()


def test_a_large_benchmark_is_indexed_in_blocks(spark, items, monkeypatch):
    monkeypatch.setattr(dc, "ITEMS_PER_INDEX", 9)
    docs = spark.createDataFrame([(i, t) for i, t in items], "doc_id bigint, text string")
    found = {r["doc_id"] for r in dc.find_leaks(docs, docs.withColumnRenamed("doc_id", "item_id")).collect()}
    assert found == {i for i, t in items if len(dc.words_of(t)) >= 5}


def test_items_of_few_words_remove_nothing(spark):
    docs = spark.createDataFrame([(1, "A spring in Paris, with rain."), (2, "Paris")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "Paris"), (2, "in Paris, with rain"), (3, None), (4, "A spring in Paris, with rain.")], "item_id bigint, text string")
    assert [(r["doc_id"], r["item_id"]) for r in dc.find_leaks(docs, benchmark).collect()] == [(1, 4)]
    assert [r["doc_id"] for r in dc.drop_leaking(docs, benchmark).collect()] == [2]
    assert sorted(r["item_id"] for r in dc.short_items(benchmark).collect()) == [1, 2, 3]
    assert (2, 1) in {(r["doc_id"], r["item_id"]) for r in dc.find_leaks(docs, benchmark, least_words=1).collect()}
