import io
import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cfdiflow.llm import token_store
from cfdiflow.session import work_dir


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**32 - 1, 7], None])
def test_codes_give_back_every_token(ids):
    rng = np.random.default_rng(1)
    ids = np.array(ids, np.uint32) if ids is not None else (rng.integers(0, 2**20, 5000) >> rng.integers(0, 20, 5000)).astype(np.uint32)
    levels = token_store.pack_levels(ids)
    assert (token_store.unpack_levels(levels) == ids).all()
    assert [token_store.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_file_of_several_segments(monkeypatch):
    monkeypatch.setattr(token_store, "TOKENS_PER_SEGMENT", 50)
    kept = io.BytesIO()
    kept.close = lambda: None
    writer = token_store.TokenWriter(kept)
    docs = {i: np.arange(i * 7, i * 7 + i, dtype=np.uint32) for i in range(40)}
    for i, ids in docs.items():
        writer.add(i, ids)
    writer.close()
    read = token_store.TokenFile(kept)
    assert len(read.segments) > 3
    got = dict(read.documents())
    assert list(got) == list(docs) and all((got[i] == docs[i]).all() for i in docs)


FILE = Path(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not FILE.is_file(), reason="TOKENIZER_DIR names no folder of tokenizer files")
def test_stored_documents_match_the_library(spark):
    texts = ["Hello  World's end\n\nÉté E\u0301te\u0301 ΑΣ ΑΣ.", None, "", " ", "a\tb\x1cc\u00a0d <|endoftext|> 123", "same", "same", "x" * 5000, "日本 🎉"]
    rows = [(i * 3 % 10, t, 1) for i, t in enumerate(texts)] + [(None, "left out", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int").repartition(4)
    files = token_store.write_tokens(docs, FILE.read_text(), 2, work_dir(spark, "tokens"))
    got = {r["doc_id"]: tuple(r)[1:] for r in token_store.read_tokens(files).collect()}
    reference, start, want = Tokenizer.from_file(str(FILE)), 0, {}
    for key, text, _ in sorted(rows[:-1], key=lambda r: r[0]):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        want[key] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want
    empty = token_store.write_tokens(docs.limit(0), FILE.read_text(), 2, work_dir(spark, "tokens"))
    assert token_store.read_tokens(empty).count() == 0


@pytest.mark.skipif(not FILE.is_file(), reason="TOKENIZER_DIR names no folder of tokenizer files")
def test_new_words_are_encoded_many_at_a_time(monkeypatch):
    own, reference, calls = token_store.WordTokenizer(FILE.read_text()), Tokenizer.from_file(str(FILE)), []
    one_by_one = own._ids
    monkeypatch.setattr(own, "_ids", lambda texts: calls.extend(texts) or one_by_one(texts))
    words = [f"word{i}, Été{i}'s" for i in range(500)]
    # Made up: texts that hold the mark between words themselves, alone and within a word.
    texts = [" ".join(words), f"{token_store.BETWEEN_WORDS} a{token_store.BETWEEN_WORDS}b  {token_store.BETWEEN_WORDS * 2}", "", "\u0301x \u0301", words[0]]
    assert [ids.tolist() for ids in own.encode(texts)] == [reference.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(calls) < 200
    monkeypatch.setattr(token_store, "REMEMBERED", 0)
    assert own.encode(["unseen words unseen"])[0].tolist() == reference.encode("unseen words unseen", add_special_tokens=False).ids
    assert "unseen" not in own.known
