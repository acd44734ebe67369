"""Packing token sequences by harmonic classes.

Sequences hold up to ``capacity`` tokens. A piece longer than a (k+1)-th and at
most a k-th of the capacity belongs to class k, and a sequence of that class
takes exactly k pieces. Every task fills the classes of its own partition, so
packing needs no shuffle and no agreement between workers. A piece that would
leave too much of its place empty is cut at the next smaller class size, and
what remains of unfinished sequences at the end is packed end to end.
"""

from __future__ import annotations

import base64
import json
import os
import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import Cache, map_batches, read_table, texts_of

END = b"\0\0\0\0"
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordTokens:
    """Token ids of texts as little-endian 32-bit numbers, equal to those of the
    whole text's encoding.

    The split pattern never joins characters across a single space that follows
    another character, so each word is encoded once, together with the space
    before it, and looked up from then on. A text with a run of spaces is
    encoded as a whole.

    ``added`` has the ids of tokens that stand outside the vocabulary of bytes,
    such as <|endoftext|>. Where a text contains one, it is cut there.
    """

    def __init__(self, path: str, added: dict[str, int]):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.words = Cache(lambda word: self._ids(" " + word))
        self.added = {token: i.to_bytes(4, "little") for token, i in added.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def _ids(self, text: str) -> bytes:
        ids = array("I", self.encode(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def ids(self, text: str) -> bytes:
        if self.cut and self.cut.search(text):
            return b"".join(self.added.get(part) or self._plain(part) for part in self.cut.split(text) if part)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if "  " in text:
            return self._ids(text)
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(map(self.words.__getitem__, rest))


def added_tokens(tokenizer: str) -> dict[str, int]:
    """Ids of the added tokens in the JSON file beside a rank file; none without that file."""
    path = os.path.splitext(tokenizer)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


class HarmonicPacker:
    """Assigns pieces of documents to sequences; see the module's text.

    ``slack`` is the share of a sequence that a class may leave empty. Pieces
    under a ``classes``-th of the capacity go end to end into a mixed sequence.
    """

    def __init__(self, first_id: int, capacity: int = 1024, slack: float = 1 / 64, classes: int = 64):
        self.capacity, self.slack, self.classes = capacity, slack, classes
        self.next_id = first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.mixed: list[tuple] = []
        self.mixed_size = 0

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        """Take the ids of one document; yield the rows of sequences that are full."""
        total, start = len(ids) // 4, 0
        while start < total:
            left = total - start
            k = self.capacity // left
            if k == 0:
                k, size = 1, self.capacity
            elif self.capacity - k * left <= self.slack * self.capacity or k >= self.classes:
                size = left
            else:
                k, size = k + 1, self.capacity // (k + 1)
            piece = (doc_id, start, ids[4 * start:4 * (start + size)], total)
            start += size
            if k >= self.classes:
                yield from self._mix(piece)
                continue
            self.open[k].append(piece)
            if len(self.open[k]) == k:
                yield from self._close(self.open.pop(k))

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, ids, total, self.next_id, offset
            offset += len(ids) // 4
        self.next_id += 1

    def _mix(self, piece: tuple, capacity: int = 0) -> Iterator[tuple]:
        doc_id, start, ids, total = piece
        capacity = capacity or self.capacity
        while ids:
            room = capacity - self.mixed_size
            self.mixed.append((doc_id, start, ids[:4 * room], total))
            self.mixed_size += min(room, len(ids) // 4)
            start, ids = start + room, ids[4 * room:]
            if self.mixed_size == capacity:
                yield from self._close(self.mixed)
                self.mixed, self.mixed_size = [], 0

    def finish(self) -> Iterator[tuple]:
        """Pack what unfinished sequences hold. The last tokens are cut into
        sequences whose lengths are powers of two, which need no padding."""
        for k in sorted(self.open):
            for piece in self.open.pop(k):
                yield from self._mix(piece)
        rest, left = self.mixed, self.mixed_size
        self.mixed, self.mixed_size = [], 0
        while left:
            size = 1 << (left.bit_length() - 1)
            taken, later, room = [], [], size
            for doc_id, start, ids, total in rest:
                n = min(room, len(ids) // 4)
                if n:
                    taken.append((doc_id, start, ids[:4 * n], total))
                if ids[4 * n:]:
                    later.append((doc_id, start + n, ids[4 * n:], total))
                room -= n
            yield from self._close(taken)
            rest, left = later, left - size


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every text and pack the ids, an end id 0 after each document.

    Returns one row for each piece: ``doc_id``, ``start`` (ids of the document
    before it), ``ids`` (little-endian 32-bit numbers), ``doc_tokens`` (ids of
    the document with the end id), ``sequence_id`` and ``offset`` in that
    sequence. Null and empty texts have the end id only; repeated rows are
    packed each for itself. ``tokenizer`` is the path of a byte-level rank file
    (one line for each token: base64, rank), present on every worker; the added
    tokens come from the vocabulary's JSON file beside it.
    """
    added = added_tokens(tokenizer)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer, added)
        packer = HarmonicPacker(TaskContext.get().partitionId() << 40, capacity)
        names = [c.split()[0] for c in PIECES.split(", ")]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        out: list[tuple] = []

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        for b in rows:
            for doc_id, text in zip(b.column(0).to_pylist(), texts_of(b.column(1))):
                out.extend(packer.add(doc_id, words.ids(text) + END))
                if len(out) >= 5_000:
                    yield flushed()
                    out.clear()
        out.extend(packer.finish())
        if out:
            yield flushed()

    return map_batches(
        docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text")), batches, PIECES)


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids.
    ``tokenizer`` defaults to the ranks of the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    length = (F.octet_length("ids") / 4).cast("long")
    return pack(read_table(spark, folder, "documents"), path).select(
        "doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
