"""Token ids on disk as directly addressable codes.

An id is cut into bytes, lowest first, and every level of bytes is stored on
its own with a bitmap that tells which ids go on in the next level.  A
directory of bit counts turns a position into one of the next level, so any
token can be read without decoding those before it.

A file holds segments of whole documents::

    segment   doc_ids i64[docs], ends i64[docs], then per level:
              bytes u8[n], continuation bitmap, ranks u32[one per 512 bits]
    footer    JSON list of segments, its length as u32, magic
"""

from __future__ import annotations

import io
import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cfdiflow.llm.frames import bounded_batches, keyed_text, text_batches
from cfdiflow.session import stage

MAGIC = b"DACTOK01"
RANK_BITS = 512
TOKENS_PER_SEGMENT = 4_000_000
# Words whose ids a worker remembers; any others are encoded again.
REMEMBERED = 1_000_000
# Words that are encoded as one text, and what stands between them.
WORDS_AT_ONCE = 50
BETWEEN_WORDS = "\x01"


# -- format ---------------------------------------------------------------

def pack_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, continuation bitmap and rank directory of every level."""
    levels, rest = [], np.ascontiguousarray(ids, np.uint32)
    while True:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        padded = np.pad(bitmap, (0, -len(bitmap) % (RANK_BITS // 8)))
        counts = np.bitwise_count(padded.view(np.uint64)).reshape(-1, RANK_BITS // 64).sum(axis=1, dtype=np.int64)
        ranks = np.r_[0, np.cumsum(counts)[:-1]].astype("<u4") if len(counts) else np.zeros(0, "<u4")
        levels.append((rest.astype(np.uint8), bitmap, ranks))
        if not more.any():
            return levels
        rest = rest[more] >> 8


def unpack_levels(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """All ids at once."""
    ids = np.zeros(0, np.uint32)
    for low, bitmap, _ in reversed(levels):
        more = np.unpackbits(bitmap, count=len(low), bitorder="little").view(bool)
        own = low.astype(np.uint32)
        own[more] |= ids << 8
        ids = own
    return ids


def token_at(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]], at: int) -> int:
    """The id at one position, from a byte per level."""
    value = 0
    for depth, (low, bitmap, ranks) in enumerate(levels):
        value |= int(low[at]) << 8 * depth
        if not bitmap[at >> 3] >> (at & 7) & 1:
            return value
        block = at // RANK_BITS
        head = bitmap[block * RANK_BITS // 8:at >> 3]
        part = int(bitmap[at >> 3]) & (1 << (at & 7)) - 1
        at = int(ranks[block]) + int(np.bitwise_count(head).sum()) + part.bit_count()
    raise ValueError("continuation past the last level")


class TokenWriter:
    """Writes documents' ids to ``out``, a binary stream."""

    def __init__(self, out):
        self.out, self.at, self.segments = out, 0, []
        self.keys: list[int] = []
        self.ids: list[np.ndarray] = []
        self.held = self.tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.keys.append(doc_id)
        self.ids.append(ids)
        self.held += len(ids)
        self.tokens += len(ids)
        if self.held >= TOKENS_PER_SEGMENT:
            self._flush()

    def _flush(self) -> None:
        levels = pack_levels(np.concatenate(self.ids))
        parts = [np.array(self.keys, "<i8"), np.cumsum([len(x) for x in self.ids], dtype="<i8"), *[x for level in levels for x in level]]
        sizes = [len(p.tobytes()) for p in parts]
        self.segments.append({"at": self.at, "sizes": sizes})
        for p in parts:
            self.out.write(p.tobytes())
        self.at += sum(sizes)
        self.keys, self.ids, self.held = [], [], 0

    def close(self) -> None:
        if self.keys:
            self._flush()
        footer = json.dumps(self.segments).encode()
        self.out.write(footer + len(footer).to_bytes(4, "little") + MAGIC)
        self.out.close()


class TokenFile:
    """Reads a file of :class:`TokenWriter` from a seekable stream."""

    def __init__(self, stream: io.RawIOBase):
        self.stream = stream
        end = stream.seek(0, 2)
        stream.seek(end - 12)
        tail = stream.read(12)
        if tail[4:] != MAGIC:
            raise ValueError("not a token file")
        size = int.from_bytes(tail[:4], "little")
        stream.seek(end - 12 - size)
        self.segments = json.loads(stream.read(size))

    def segment(self, k: int):
        """doc_ids, ends and levels of one segment."""
        self.stream.seek(self.segments[k]["at"])
        raw = [self.stream.read(n) for n in self.segments[k]["sizes"]]
        kinds = (np.uint8, np.uint8, "<u4")
        parts = [np.frombuffer(x, kinds[i % 3]) for i, x in enumerate(raw[2:])]
        levels = [tuple(parts[i:i + 3]) for i in range(0, len(parts), 3)]
        return np.frombuffer(raw[0], "<i8"), np.frombuffer(raw[1], "<i8"), levels

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        for k in range(len(self.segments)):
            keys, ends, levels = self.segment(k)
            yield from zip(keys.tolist(), np.split(unpack_levels(levels), ends[:-1]))


# -- tokens ---------------------------------------------------------------

class WordTokenizer:
    """A tokenizer that drops white space, called once per distinct word."""

    def __init__(self, description: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pair = [self._ids([x])[0] for x in ("ab", "cd", " ", "\n", "ab cd", "ab\ncd")]
        self.by_word = not pair[2] and not pair[3] and pair[4] == pair[5] == pair[0] + pair[1]
        self.between = np.frombuffer(self._ids([BETWEEN_WORDS])[0], "<u4")
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word.  Words are encoded many at a time, with a word of one id between them."""
        if len(self.between) != 1:
            return self._ids(words)
        groups = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        out = []
        for group, raw in zip(groups, self._ids([f" {BETWEEN_WORDS} ".join(g) for g in groups])):
            cuts = (np.flatnonzero(np.frombuffer(raw, "<u4") == self.between[0]) * 4).tolist()
            if len(cuts) == len(group) - 1:
                out += [raw[a:b] for a, b in zip([0, *[c + 4 for c in cuts]], [*cuts, len(raw)])]
            else:  # one of the words has that id, too
                out += self._ids(group)
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.frombuffer(x, "<u4") for x in self._ids(texts)]
        words = [t.replace("\n", " ").split(" ") for t in texts]
        found = [list(map(self.known.get, ws)) for ws in words]
        gaps = [[i for i, x in enumerate(ids) if x is None] for ids in found]
        fresh = list({ws[i] for ws, gap in zip(words, gaps) for i in gap})
        learnt = dict(zip(fresh, self._word_ids(fresh)))
        for ws, ids, gap in zip(words, found, gaps):
            for i in gap:
                ids[i] = learnt[ws[i]]
        if len(self.known) + len(learnt) <= REMEMBERED:
            self.known |= learnt
        return [np.frombuffer(b"".join(ids), "<u4") for ids in found]


@lru_cache(maxsize=2)
def word_tokenizer(description: str) -> WordTokenizer:
    """The tokenizer of a file's content, built once per Python worker."""
    return WordTokenizer(description)


# -- operations -----------------------------------------------------------

def write_tokens(docs: DataFrame, description: str, end_id: int, folder: str) -> DataFrame:
    """Write the token ids of ``docs`` below ``folder``, in order of doc_id.

    ``description`` is the content of a file of the ``tokenizers`` library;
    ``end_id`` ends each document, also null and empty ones.  ``folder`` has to
    be one that all executors reach.  Rows without doc_id are left out, as they
    have no place in the order; repeated ones are written each.  Returns
    ``path, start, tokens``: the files and how many ids stand before each.
    """
    spark = bounded_batches(docs.sparkSession)
    shared = spark.sparkContext.broadcast(description)
    ordered = keyed_text(docs).where("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, writer, first = word_tokenizer(shared.value), None, 0
        store, base = pafs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.tokens"  # each attempt writes its own file
        end = np.array([end_id], "<u4")
        for ids, texts in text_batches(batches):
            if writer is None:
                store.create_dir(base, recursive=True)
                writer, first = TokenWriter(store.open_output_stream(f"{base}/{name}", compression=None)), ids[0].as_py()
            for key, tokens in zip(ids.to_pylist(), own.encode(texts)):
                writer.add(key, np.concatenate([tokens, end]))
        if writer:
            writer.close()
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([first]), pa.array([writer.tokens])],
                                  ["path", "first", "tokens"])

    files = stage(ordered.mapInArrow(run, "path string, first bigint, tokens bigint"), "token-files")
    before = F.sum("tokens").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))  # one row per file
    return stage(files.select("path", F.coalesce(before, F.lit(0)).alias("start"), "tokens"), "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document in the files of :func:`write_tokens`.

    Returns ``doc_id, start, n_tokens, ids_crc32``: the number of ids before
    it in all files, its own ids and their checksum as little-endian 32-bit
    numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, place = pafs.FileSystem.from_uri(path)
                with store.open_input_file(place) as stream:
                    rows = []
                    for doc_id, ids in TokenFile(stream).documents():
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
