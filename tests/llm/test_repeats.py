import random

import pytest

from cfdiflow.llm import repeats


def plain(texts):
    first = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p:p + 50], i)
    out = {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        out[i] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans)
    return out


@pytest.mark.parametrize("part, most", [(16 << 20, 10**6), (3000, 10**6), (3000, 20), (16 << 20, 0)])
def test_removed_bytes_match_brute_force(spark, monkeypatch, part, most):
    monkeypatch.setattr(repeats, "BYTES_PER_PART", part)
    monkeypatch.setattr(repeats, "STRETCHES_PER_PART", most)
    monkeypatch.setattr(repeats, "RUNS_AT_ONCE", 30)
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [letters(n) for n in (30, 44, 45, 60, 90, 400)]
    texts = {rng.randrange(-50, 10**6): "".join(rng.choice([letters(rng.randrange(80)), rng.choice(passages)]) for _ in range(8)) for _ in range(80)}
    same = letters(300)
    texts |= {1: same, 2: same, 3: None, 4: "", 5: same[:50], 6: same[:49], 7: "ab" * 400, 8: "x" + "ab" * 300, 9: same[100:] + same[:150],
              10: "z" * 49, 11: "z" * 50, 12: "z" * 51}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(2, same, 0), (None, same, 0)], "doc_id bigint, text string, start int")
    rows = [tuple(r) for r in repeats.remove_repeats(docs.repartition(3)).collect()]
    assert len(rows) == len(texts) + 2
    want = plain(texts) | {None: (same.encode(), len(same.encode()), 0, 0)}
    for doc_id, *got in rows:
        assert (bytes(got[0]), *got[1:]) == want[doc_id], doc_id
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_index_tells_equal_runs_apart():
    rng = random.Random(1)
    for _ in range(40):
        pieces = ["".join(rng.choice("ab\0") for _ in range(rng.choice([3, 60, 200]))) for _ in range(5)]
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(30))).encode() + repeats.END
        leaders = repeats.equal_runs(repeats.index_runs(text), len(text)).tolist()
        pairs = {(text[i:i + 50], leaders[i]) for i in range(len(text) - 50)}
        assert len(pairs) == len({run for run, _ in pairs}) == len({leader for _, leader in pairs})


def test_passage_in_most_documents(spark, monkeypatch):
    monkeypatch.setattr(repeats, "STRETCHES_AT_ONCE", 40)
    passage = "This sentence stands at the foot of most pages, and it is longer than fifty bytes. "
    texts = {i: f"{i * 7919} " * 3 + (passage if i % 3 else "") + f" {i * 104729}" * 4 for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    want = plain(texts)
    for row in repeats.remove_repeats(docs).collect():
        assert (bytes(row["kept"]), *row[2:]) == want[row["doc_id"]]


def test_phrase_amid_different_text_fills_no_part(spark, monkeypatch):
    monkeypatch.setattr(repeats, "STRETCHES_PER_PART", 100)
    monkeypatch.setattr(repeats, "BYTES_PER_PART", 20_000)
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n)).encode()
    rows = [(7, i, 5, letters(26) + b"all rights are reserved." + letters(26)) for i in range(2000)] + [(8, 1, 0, letters(60))]
    cut = spark.createDataFrame(rows, "part bigint, doc_id bigint, start bigint, bytes binary").selectExpr("*", "xxhash64(bytes) AS stretch")
    spread = [tuple(r) for r in repeats._spread(cut).select("part", "doc_id", "start", "bytes").collect()]
    runs = {(d, s + i, b[i:i + 50]) for p, d, s, b in rows if p == 7 for i in range(len(b) - 49)}
    assert {(d, s, bytes(b)) for p, d, s, b in spread if p < 0} == runs and len(spread) == len(runs) + 1
    parts = [p for p, *_ in spread]
    assert max(map(parts.count, set(parts))) < len(parts) / 20
