import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cfdiflow.llm import byte_pair

FILE = Path(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not FILE.is_file(), reason="TOKENIZER_DIR names no folder of tokenizer files")

TEXTS = ["", " ", "  ", "\n", "a", "Hello there, world!", "two  blanks   three", "line.\nNext line\n\n  indented\t tab ",
         "it's we'll I'd 've 'S", "ends with blank ", "12345 + 67 = 8", "é è Über große Straße", "日本語のテキスト 🎉🎉",
         "<|endoftext|>", "a<|endoftext|>b <|endoftext|> c", "x\x00y \x00 z", "nbsp here   line", "\x1c\x1d a",
         "a" * 700, "ab" * 333 + " tail", "é combining", " lead", "\nlead", "don't stop\n"]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(str(FILE))


def test_ids_and_text_match_the_library(reference):
    own = byte_pair.BytePairCodec(FILE.read_text())
    rng = random.Random(1)
    mixed = ["".join(rng.choice(["th", "e", " ", "\n", "ing", "É", "ß", "7", ".", ",", "'s", "\t", "  ", "zq", "🎉"])
                     for _ in range(rng.randrange(60))) for _ in range(1500)]
    for text, ids in zip(TEXTS + mixed, own.encode(TEXTS + mixed)):
        want = reference.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text
        assert own.decode(want) == reference.decode(want, skip_special_tokens=False)


def test_pieces_beyond_the_memory_are_encoded_again(reference, monkeypatch):
    monkeypatch.setattr(byte_pair, "REMEMBERED", 3)
    own = byte_pair.BytePairCodec(FILE.read_text())
    for text in ["one two", "three four five six", "one two three seven", "two"]:
        assert own.encode([text])[0].tolist() == reference.encode(text, add_special_tokens=False).ids


def test_documents_round_trip(spark):
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, None, "twice", "twice"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    encoded = byte_pair.encode_documents(docs, FILE.read_text())
    got = {r["doc_id"]: r["decoded"] for r in byte_pair.decode_documents(encoded, FILE.read_text()).collect()}
    assert got == {i: t or "" for i, t, _ in rows}
    assert byte_pair.encode_documents(docs.limit(0), FILE.read_text()).count() == 0
