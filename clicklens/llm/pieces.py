"""Encoding and decoding with the pieces of a SentencePiece model.

One Aho-Corasick automaton holds all pieces. Reading a text once, it reports
every piece that ends at each position (its output links), and a Viterbi table
keeps for each position how the best segmentation up to there ends. For a model
of log probabilities the best is the largest sum of scores. For a model of
merges, whose scores are ranks, a piece may follow another only if merging
their joint text would leave exactly these two; just one ending then remains
for each position, and the path is what merging the whole text gives.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import map_batches, read_table, texts_of

SPACE = "▁"


class Pieces:
    """The vocabulary of a model file and the two directions of its use.

    The text gets a space in front, spaces become ``SPACE``, and characters
    without a piece are spelt in bytes. No piece reaches from a word into the
    next, so words are encoded once and looked up from then on (at most
    ``limit`` of them at a time); texts with runs of spaces are encoded whole.
    """

    def __init__(self, path: str, limit: int = 1_200_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        self.names = [model.id_to_piece(i) for i in size]
        special = {i for i in size if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.bytes = {int(self.names[i][3:5], 16): i for i in size if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.scores = {self.names[i]: model.get_score(i) for i in size if i not in special}
        self.id_of = {self.names[i]: i for i in size if i not in special}
        self.merges = all(s == int(s) for s in self.scores.values())
        self.spelt = [self.names[i].replace(SPACE, " ").encode() if i not in special else b"" for i in size]
        for value, i in self.bytes.items():
            self.spelt[i] = bytes([value])
        self.lowest = min(self.scores.values(), default=0.0) - 10
        self.automaton = ahocorasick.Automaton()
        for name in self.id_of:
            self.automaton.add_word(name, (name, len(name)))
        self.automaton.make_automaton()
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.limit = limit

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, the best-scored (then leftmost) pair first, to the end."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = self.scores.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, last: str, piece: str) -> bool:
        if len(self.apart) > 4 * self.limit:
            self.apart.clear()
        known = self.apart[last, piece] = self.merged(last + piece) == ([last, piece] if last else [piece])
        return known

    def _by_merges(self, text: str) -> list[str | None]:
        """For each position the piece that ends there when merging is done."""
        last: list[str | None] = [""] + [None] * len(text)
        apart = self.apart
        for end, (piece, size) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - size]
                if before is None:
                    before = last[end - size] = text[end - size - 1]
                known = apart.get((before, piece))
                if known or known is None and self._may_follow(before, piece):
                    last[end] = piece
        return last

    def _by_scores(self, text: str) -> list[str | None]:
        """For each position the last piece of the segmentation with the largest sum."""
        last: list[str | None] = [""] + [None] * len(text)
        best = [0.0] + [float("-inf")] * len(text)
        done = 0
        for end, (piece, size) in [*self.automaton.iter(text), (len(text), ("", 0))]:
            for i in range(done + 1, end + 1):
                if last[i] is None:
                    last[i], best[i] = text[i - 1], best[i - 1] + self.lowest
            done = end
            if size and best[end + 1 - size] + self.scores[piece] > best[end + 1]:
                best[end + 1], last[end + 1] = best[end + 1 - size] + self.scores[piece], piece
        return last

    def segment(self, text: str) -> list[str]:
        """The pieces of a text in which spaces are written as ``SPACE``; a
        character that no piece holds stands alone."""
        last = self._by_merges(text) if self.merges else self._by_scores(text)
        out, i = [], len(text)
        while i:
            piece = last[i] or text[i - 1]
            out.append(piece)
            i -= len(piece)
        return out[::-1]

    def _ids(self, text: str) -> bytes:
        out = array("i")
        for piece in self.segment(text):
            i = self.id_of.get(piece)
            if i is not None:
                out.append(i)
            elif self.bytes:
                out.extend(self.bytes[b] for b in piece.encode("utf-8", "replace"))
            else:
                out.append(self.unknown)
        return out.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; an empty text has none."""
        if not text:
            return np.empty(0, np.int32)
        if "  " in text or text[0] == " " or SPACE in text:
            return np.frombuffer(self._ids(SPACE + text.replace(" ", SPACE)), np.int32)
        words, found = self.words, []
        if len(words) > self.limit:
            words.clear()
        for w in text.split(" "):
            ids = words.get(w)
            if ids is None:
                ids = words[w] = self._ids(SPACE + w)
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space in front."""
        return b"".join(map(self.spelt.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: (doc_id, ids, restored) for each
    row, where ``restored`` tells whether decoding gives the text back. Null and
    empty texts have no ids. ``model`` is a file present on every worker."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for b in rows:
            for i in range(0, b.num_rows, 500):
                part = b.slice(i, 500)
                texts = texts_of(part.column(1))
                ids = [pieces.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32())),
                    pa.array([pieces.decode(x) == t for x, t in zip(ids, texts)], pa.bool_()),
                ], names=["doc_id", "ids", "restored"])

    return map_batches(
        docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text")),
        batches, "doc_id long, ids array<int>, restored boolean")


def encode_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document. ``model`` defaults to the 32k piece model in ``TOKENIZER_DIR``."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(read_table(spark, folder, "documents"), path).select("doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), "restored")
