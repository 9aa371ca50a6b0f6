"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

Encoding repeatedly merges the adjacent pair of lowest rank, the leftmost
first.  A segment tree over the pairs of a word keeps the lowest (rank,
position) at its root; a merge changes three leaves and the nodes above them.
Words are merged in lockstep: one array holds the trees of many words, so that
each step is a few array operations, whatever the number of words.

The results are those of the ``tokenizers`` library for byte-level BPE files,
without truncation and padding.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cfdiflow.llm.frames import bounded_batches, keyed_text, text_batches

WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# White space next to which a text can't be cut at single blanks and line ends.
JOINED_SPACE = re.compile(r"[^\S \n]|\x00")
NO_PAIR = np.iinfo(np.int64).max
# Tree leaves of the words that are merged together.
BLOCK_CELLS = 1 << 16
# Pieces of text whose ids a worker remembers; any others are encoded again.
REMEMBERED = 600_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    itself if printable in Latin-1, else the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """One tokenizer file, ready to encode and decode texts."""

    def __init__(self, description: str):
        spec = json.loads(description)
        before, vocab = spec["pre_tokenizer"], spec["model"]["vocab"]
        if spec["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"]:
            raise ValueError("not a plain byte-level BPE file")
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_split = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        keys, rank = np.unique(keys, return_index=True)
        self.pair_keys, self.pair_ranks = np.r_[keys, NO_PAIR], np.r_[rank, 0]
        self.merged = np.array([vocab[a + b] for a, b in merges] or [0], np.int64)
        self.known: dict[str, bytes] = {}

    # -- encoding ---------------------------------------------------------

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Tree leaf of each pair: its rank with its position, or NO_PAIR."""
        key = left << 32 | right
        place = np.searchsorted(self.pair_keys, key)
        found = (self.pair_keys[place] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[place] * width + at, NO_PAIR)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, merged on its own, as little-endian 32-bit numbers."""
        out = [b""] * len(words)
        size = np.fromiter(map(len, words), np.int64, len(words))
        # Words whose trees have equal width go together, as many at a time as
        # fit a processor's cache.
        width = 1 << np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64)
        for w in np.unique(width).tolist():
            members = np.flatnonzero((width == w) & (size > 0))
            step = max(1, BLOCK_CELLS // w)
            for i in range(0, len(members), step):
                part = members[i:i + step].tolist()
                ids, counts = self._merge_block([words[k] for k in part], size[part], w)
                packed, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
                start = 0
                for k, end in zip(part, ends):
                    out[k] = packed[start:end]
                    start = end
        return out

    def _merge_block(self, words: list[bytes], size: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of at most ``width`` bytes, end to end, and their counts.

        Every array has one row per word and is addressed flat; a spare column
        behind each word takes what lies past its ends.
        """
        n, span = len(words), width + 1
        inside = np.arange(span) < size[:, None]
        token = np.full((n, span), -1, np.int64)
        token[inside] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        place = np.arange(width)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), n)
        before = np.tile(np.r_[width, place], n)
        tree = np.full((n, 2 * width), NO_PAIR, np.int64)
        tree[:, width:] = self._leaf(token[:, :-1], token[:, 1:], place, width)
        level = width
        while level > 1:
            level //= 2
            np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2], out=tree[:, level:2 * level])
        token, tree = token.ravel(), tree.ravel()
        shift = width.bit_length() - 1
        cells, nodes = np.arange(n) * span, np.arange(n) * 2 * width
        while True:
            root = tree[nodes + 1]
            going = root != NO_PAIR
            if not going.all():
                cells, nodes, root = cells[going], nodes[going], root[going]
            if not len(root):
                break
            at = root & (width - 1)
            here = cells + at
            gone = after[here]
            new = self.merged[root >> shift]
            token[here] = new
            token[cells + gone] = -1
            following, previous = after[cells + gone], before[here]
            after[here] = following
            before[cells + following] = at
            token[cells + width] = -1
            inner = previous < width
            p = previous[inner]
            leaves = self._leaf(np.r_[new, token[(cells + previous)[inner]]], np.r_[token[cells + following], new[inner]],
                                np.r_[at, p], width)
            base = np.r_[nodes, nodes, nodes[inner]]
            leaf = np.r_[gone, at, p] + width
            tree[base + leaf] = np.r_[np.full(len(gone), NO_PAIR), leaves]
            for _ in range(shift):
                leaf >>= 1
                child = base + 2 * leaf
                tree[base + leaf] = np.minimum(tree[child], tree[child + 1])
        token = token.reshape(n, span)
        alive = token >= 0
        return token[alive], alive.sum(axis=1)

    def _pieces(self, text: str) -> list[str]:
        """Cut where words end for certain; the pieces are encoded one by one.

        A single blank starts a word and a single line end is one, which needs
        no pattern.  Texts with any other white space are cut by the pattern.
        """
        if "  " in text or " \n" in text or "\n " in text or "\n\n" in text or text[-1:] == " " \
                or JOINED_SPACE.search(text):
            return WORD.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        names = list(pieces)
        words = [WORD.findall(p) for p in names]
        flat = list({w for ws in words for w in ws})
        ids = dict(zip(flat, self.merge_words([w.encode("utf-8", "replace") for w in flat])))
        return {p: ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws]) for p, ws in zip(names, words)}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; special tokens in a text keep their own id."""
        parts: list[list] = []
        for text in texts:
            mine: list = []
            at = 0
            for hit in self.special_split.finditer(text) if self.special else ():
                mine += [self._pieces(text[at:hit.start()]), hit[0]]
                at = hit.end()
            parts.append([*mine, self._pieces(text[at:])])
        fresh = {p for mine in parts for x in mine if isinstance(x, list) for p in x if p not in self.known}
        learnt = self._learn(fresh) if fresh else {}
        if len(self.known) + len(learnt) <= REMEMBERED:
            self.known |= learnt
            learnt = {}
        known = self.known.__getitem__ if not learnt else lambda p: self.known.get(p) or learnt.get(p, b"")
        out = []
        for mine in parts:
            joined = b"".join([b"".join(map(known, x)) if isinstance(x, list)
                               else self.special[x].to_bytes(4, "little") for x in mine])
            out.append(np.frombuffer(joined, "<u4").astype(np.int32))
        return out

    # -- decoding ---------------------------------------------------------

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``, special tokens included; bytes that aren't UTF-8
        become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(description: str) -> BytePairCodec:
    """The codec of a tokenizer file's content, built once per Python worker."""
    return BytePairCodec(description)


def encode_documents(docs: DataFrame, description: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every text.

    ``description`` is the content of a byte-level BPE file of the
    ``tokenizers`` library.  Null and empty texts give an empty array; rows
    that repeat are encoded each; other columns are ignored.
    """
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(description)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for keys, texts in text_batches(batches):
            ids = own.encode(texts)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.record_batch([keys, pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["doc_id", "ids"])

    return keyed_text(docs).mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, description: str) -> DataFrame:
    """``doc_id, ids, decoded``: the text of every array of ids; null ids count
    as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(description)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            ids = batch.column(1)
            texts = [own.decode(x.values.to_numpy().tolist()) if x.is_valid else "" for x in ids]
            yield pa.record_batch([batch.column(0), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")
