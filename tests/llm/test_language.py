import random

import numpy as np

from cfdiflow.llm import language

# Made-up languages: words are drawn from syllables of their own.
SYLLABLES = {"aa": ["tor", "ing", "wh", "the", "an"], "bb": ["eau", "ré", "oui", "les", "ç"], "cc": ["sch", "ung", "ü", "ver", "ge"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def corpus(seed, n, words=60):
    rng = random.Random(seed)
    return [(i, prose(rng, lang, words), lang, "x") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=n))]


SCHEMA = "doc_id bigint, text string, lang string, score string"


def test_held_out_accuracy_and_odd_rows(spark):
    learnt = corpus(1, 200) + [(900, None, "aa", None), (901, "no language", None, None), (901, "", "bb", None)]
    prototypes = language.learn_prototypes(spark.createDataFrame(learnt, SCHEMA))
    assert set(prototypes) == set(SYLLABLES)
    held_out = corpus(2, 150)
    odd = [(1000, None, "aa", None), (1001, "", "aa", None), (1002, "12 34 !", None, None), (1003, "🎉", None, None)]
    docs = spark.createDataFrame(held_out + odd, SCHEMA)
    got = {r["doc_id"]: r for r in language.identify(docs, prototypes).collect()}
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang, _ in held_out]) > 0.98
    assert all(0 < got[i]["score"] <= 1 for i, *_ in held_out)
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0) for i in range(1000, 1004))
    kept = language.keep_known_languages(docs, prototypes)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(150))
    assert language.identify(docs.limit(0), prototypes).count() == 0
    assert language.learn_prototypes(docs.limit(0)) == {}
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}


def test_profile_is_the_sum_of_bound_letter_groups():
    text = "Abc é z. cab"
    table, v = language.symbol_table(), language.letter_vectors()
    s = [0, *table[[ord(c) for c in text.lower()]], 0]
    want = sum(np.roll(v[a], 2) * np.roll(v[b], 1) * v[c] for a, b, c in zip(s, s[1:], s[2:]) if a or b or c)
    got = language.profiles(["", text, "x" * 300_000, text])
    assert np.allclose(got[1], want / np.linalg.norm(want), atol=1e-5) and np.allclose(got[1], got[3])
    assert not got[0].any()


def test_learning_draws_about_the_stated_number(spark):
    rows = spark.createDataFrame([(i, "the an tor", "aa", None) for i in range(500)], SCHEMA)
    assert set(language.learn_prototypes(rows, per_language=50)) == {"aa"}


def test_texts_stay_if_no_document_has_a_label(spark):
    docs = spark.createDataFrame([(1, "the an tor", None, None), (2, "12 !", None, None), (3, None, None, None), (4, "é", None, None)], SCHEMA)
    kept = language.keep_known_languages(docs, language.learn_prototypes(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]
