"""Language-model scores from an n-gram trie that is spread over the cluster.

Texts are coded once as word numbers, in blocks of bounded size. The model's
two levels, words and pairs of words, are cut into shards by hash. A block asks
each shard about its own distinct words and pairs, and gets counts and
quantised probabilities back in the order it asked in; so no worker ever holds
the whole model, a frequent word costs one question for each block, and the
model may grow with the corpus.

A shard of pairs is a trie in memory-mapped arrays: the contexts, Elias-Fano
coded pointers to where each context's successors begin, the successors sorted
within their context, and a byte for each one's probability. A pair is found by
a search among the successors of its context only.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import fold, map_batches, read_table, stored, texts_of

END = 1  # stands for the end of a text among the words' hashes
BLOCK_TOKENS = 1_500_000
SHARD_TOKENS = 4_000_000
STEP = 0.035  # of a probability code, in decimal logarithms
ANSWERS = "block long, shard long, kind long, data binary"


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _unpack(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


class _Hashes(dict):
    """64-bit hashes of words, each computed once; emptied when large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word) | 2
        return h


class EliasFano:
    """A rising sequence of whole numbers in about 2 + log2(range / length) bits each."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        self.shift = max(0, (top // max(n, 1)).bit_length() - 1)
        self.low = (values & ((1 << self.shift) - 1)).astype(np.uint32 if self.shift > 16 else np.uint16)
        bits = np.zeros((((top >> self.shift) + n) // 64 + 1) * 64, np.uint8)
        bits[(values >> self.shift) + np.arange(n)] = 1
        self.high = np.packbits(bits)
        self.before = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(1, dtype=np.int64))])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        out = np.empty(len(at), np.int64)
        for i in range(0, len(at), 100_000):
            some = at[i:i + 100_000]
            word = np.searchsorted(self.before, some, "right") - 1
            ones = np.unpackbits(self.high.reshape(-1, 8)[word], axis=1).cumsum(1, dtype=np.uint8)
            place = (ones == (some - self.before[word] + 1)[:, None]).argmax(1)
            out[i:i + 100_000] = ((word * 64 + place - some) << self.shift) | self.low[some]
        return out


class PairTrie:
    """Successors and quantised probabilities by context, in memory-mapped files."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, totals: np.ndarray):
        """Pairs sorted by context, then word; ``totals`` has each pair's context count."""
        new = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])) if len(contexts) else np.empty(0, np.int64)
        self.pointers = EliasFano(np.append(new, len(contexts)))
        code = np.clip(np.rint(-np.log10(counts / np.maximum(totals, 1)) / STEP), 0, 254) + 1
        self.contexts, self.words, self.codes = (self._mapped(x) for x in (contexts[new], words, code.astype(np.uint8)))

    @staticmethod
    def _mapped(values: np.ndarray) -> np.ndarray:
        if not len(values):
            return values
        with tempfile.TemporaryFile() as file:
            file.write(np.ascontiguousarray(values).data)
            file.flush()
            return np.memmap(file, values.dtype, "r", shape=values.shape)

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The code of each pair; 0 if the trie doesn't have it."""
        out = np.zeros(len(words), np.uint8)
        if not len(self.words):
            return out
        at = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        known = np.flatnonzero(self.contexts[at] == contexts)
        low, end = self.pointers[at[known]], self.pointers[at[known] + 1]
        high, wanted = end.copy(), words[known]
        active = np.arange(len(known))
        while len(active):
            middle = (low[active] + high[active]) >> 1
            less = self.words[middle] < wanted[active]
            low[active[less]], high[active[~less]] = middle[less] + 1, middle[~less]
            active = active[low[active] < high[active]]
        hit = low < end
        hit[hit] = self.words[low[hit]] == wanted[hit]
        out[known[hit]] = self.codes[low[hit]]
        return out


def code_texts(docs: DataFrame) -> DataFrame:
    """Blocks of texts (doc_id, text, train) as word numbers: the documents,
    whether they train, where each ends, the distinct words' sorted hashes, and
    the words of all texts as places in that list."""
    shape = "block long, doc_ids binary, train binary, ends binary, words binary, tokens binary, trained long"

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        hashes, block = _Hashes(), TaskContext.get().partitionId() << 32
        held, size = [], 0

        def coded() -> pa.RecordBatch:
            tokens = np.concatenate([h for _, _, h in held])
            words, tokens = np.unique(tokens, return_inverse=True)
            ends = np.cumsum([len(h) for _, _, h in held])
            train = np.array([t for _, t, _ in held], bool)
            known = pa.array([i for i, _, _ in held], pa.int64())
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, pa.schema([("id", pa.int64())])) as out:
                out.write_batch(pa.RecordBatch.from_arrays([known], names=["id"]))
            trained = int(np.diff(ends, prepend=0)[train].sum())
            return pa.RecordBatch.from_pylist([{
                "block": block, "doc_ids": sink.getvalue().to_pybytes(), "train": _pack(train), "ends": _pack(ends),
                "words": _pack(words), "tokens": _pack(tokens.astype(np.int32)), "trained": trained}])

        for b in parts:
            for doc_id, text, train in zip(b.column(0).to_pylist(), texts_of(b.column(1)), b.column(2).to_pylist()):
                found = text.encode("utf-8", "surrogatepass").lower().split()
                h = np.empty(len(found) + 1, np.uint64)
                h[:-1] = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
                h[-1] = END
                held.append((doc_id, train, h))
                size += len(h)
                if size >= BLOCK_TOKENS:
                    yield coded()
                    held, size, block = [], 0, block + 1
        if held:
            yield coded()

    return map_batches(docs, batches, shape)


def _read_block(row: dict) -> dict:
    kinds = {"train": bool, "ends": np.int64, "words": np.uint64, "tokens": np.int32}
    return {k: _unpack(row[k], t) for k, t in kinds.items()}


def _blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for b in parts:
        for i in range(b.num_rows):
            yield b.slice(i, 1).to_pylist()[0]


def _word_shards(words: np.ndarray, shards: int) -> np.ndarray:
    return ((words >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)


def _pairs(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct neighbours of a block as places (context, word) in its word
    list, in order, and for each token the place of its pair, or -1 for first tokens."""
    n, tokens = len(block["words"]), block["tokens"].astype(np.int64)
    inside = np.ones(len(tokens), bool)
    inside[np.concatenate([[0], block["ends"][:-1]])] = False
    at = np.flatnonzero(inside)
    keys, place = np.unique(tokens[at - 1] * n + tokens[at], return_inverse=True)
    of = np.full(len(tokens), -1)
    of[at] = place
    return keys // n, keys % n, of


def _pair_shards(block: dict, left: np.ndarray, right: np.ndarray, shards: int, frequent: dict[int, int]) -> np.ndarray:
    """A context's pairs share a shard, but those of frequent contexts are spread by word."""
    words = block["words"]
    spread = np.isin(words, np.fromiter(frequent, np.uint64, len(frequent)))[left]
    mixed = words[left] ^ np.where(spread, words[right], np.uint64(0))
    return _word_shards(mixed * np.uint64(0x9E3779B97F4A7C15), shards)


def _in_training(block: dict) -> np.ndarray:
    return np.repeat(block["train"], np.diff(block["ends"], prepend=0))


def count_words(coded: DataFrame, shards: int, frequent_from: int) -> DataFrame:
    """Answers of kind 0: for each block and shard, the training counts of the
    block's words. Each shard also reports, as block -1, its number of distinct
    training words and the words counted ``frequent_from`` times or more."""

    def ask(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(parts):
            block = _read_block(row)
            counts = np.bincount(block["tokens"][_in_training(block)], minlength=len(block["words"]))
            shard = _word_shards(block["words"], shards)
            yield pa.RecordBatch.from_pylist([
                {"shard": int(s), "block": row["block"], "words": _pack(block["words"][shard == s]), "counts": _pack(counts[shard == s])}
                for s in np.unique(shard)])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        asked = [_unpack(w, np.uint64) for w in rows.words]
        words, place = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(place, np.concatenate([_unpack(c, np.int64) for c in rows.counts])).astype(np.int64)
        ends = np.cumsum([len(a) for a in asked])[:-1]
        often = totals >= frequent_from
        report = np.concatenate([[(totals > 0).sum()], words[often].view(np.int64), totals[often]])
        return pd.DataFrame({
            "block": [*rows.block, -1], "shard": rows.shard.iloc[0], "kind": 0,
            "data": [*map(_pack, np.split(totals[place], ends)), _pack(report)]})

    asked = map_batches(coded, ask, "shard long, block long, words binary, counts binary")
    return asked.groupBy("shard").applyInPandas(answer, ANSWERS)


def look_up_pairs(coded: DataFrame, shards: int, frequent: dict[int, int]) -> DataFrame:
    """Answers of kind 1: for each block and shard, the codes of the block's pairs."""

    def ask(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(parts):
            block = _read_block(row)
            left, right, of = _pairs(block)
            counts = np.bincount(of[(of >= 0) & _in_training(block)], minlength=len(left))
            shard = _pair_shards(block, left, right, shards, frequent)
            order = np.argsort(shard, kind="stable")
            bounds = np.searchsorted(shard[order], np.arange(shards + 1))
            for s in range(shards):
                at = order[bounds[s]:bounds[s + 1]]
                if len(at):
                    context, size = np.unique(left[at], return_counts=True)
                    yield pa.RecordBatch.from_pylist([{
                        "shard": s, "block": row["block"], "contexts": _pack(block["words"][context]), "sizes": _pack(size.astype(np.int32)),
                        "words": _pack((block["words"][right[at]] >> np.uint64(32)).astype(np.uint32)), "counts": _pack(counts[at].astype(np.int32))}])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        asked = [(np.repeat(_unpack(c, np.uint64), _unpack(n, np.int32)), _unpack(w, np.uint32)) for c, n, w in zip(rows.contexts, rows.sizes, rows.words)]
        context, word = np.concatenate([c for c, _ in asked]), np.concatenate([w for _, w in asked])
        counts = np.concatenate([_unpack(c, np.int32) for c in rows.counts])
        trained = np.flatnonzero(counts)
        order = trained[np.lexsort((word[trained], context[trained]))]
        context, word, counts = context[order], word[order], counts[order]
        if len(order):
            start = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (word[1:] != word[:-1])]))
            context, word, counts = context[start], word[start], np.add.reduceat(counts, start)
        distinct, place = np.unique(context, return_inverse=True)
        totals = np.bincount(place, counts, len(distinct))
        for i in np.flatnonzero(np.isin(distinct, np.fromiter(frequent, np.uint64, len(frequent)))):
            totals[i] = frequent[int(distinct[i])]
        trie = PairTrie(context, word, counts, totals[place])
        return pd.DataFrame({"block": rows.block, "shard": rows.shard, "kind": 1, "data": [_pack(trie.find(c, w)) for c, w in asked]})

    asked = map_batches(coded, ask, "shard long, block long, contexts binary, sizes binary, words binary, counts binary")
    return asked.groupBy("shard").applyInPandas(answer, ANSWERS)


def score_texts(docs: DataFrame, pair_weight: float = 0.3) -> DataFrame:
    """Score rows (doc_id, text, train); the rows marked ``train`` are learned from.

    Tokens are the lower-cased words and one end for each text. ``base_score``
    adds log10 of the add-one smoothed share of each token; in ``score`` a
    token's probability is that share mixed with how often it follows the token
    before, by ``pair_weight``, where that one occurs in training. Null and empty
    texts have the end only; repeated rows count and are scored each for itself.
    Without rows the result is empty.
    """
    coded = stored(code_texts(docs), "coded-texts")
    total = coded.agg(F.sum("trained").alias("n"), F.sum(F.octet_length("tokens")).alias("size")).first()
    trained = total.n or 0
    shards = max(int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2, (total.size or 0) // SHARD_TOKENS, 1)
    counted = stored(count_words(coded, shards, max(1, trained // (16 * shards))), "word-counts")
    distinct, frequent = 0, {}
    for r in counted.where("block = -1").collect():
        report = _unpack(r.data, np.int64)
        distinct += int(report[0])
        words, counts = np.split(report[1:], 2)
        frequent.update(zip(words.view(np.uint64).tolist(), counts.tolist()))
    answers = counted.where("block >= 0").unionByName(look_up_pairs(coded, shards, frequent))
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("kind", "shard", "data")).alias("answers"))

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(parts):
            block = _read_block(row)
            told = {(a["kind"], a["shard"]): a["data"] for a in row["answers"]}
            counts = np.zeros(len(block["words"]), np.int64)
            shard = _word_shards(block["words"], shards)
            for s in np.unique(shard):
                counts[shard == s] = _unpack(told[0, s], np.int64)
            left, right, of = _pairs(block)
            codes = np.zeros(len(left) + 1, np.uint8)
            order = np.argsort(shard := _pair_shards(block, left, right, shards, frequent), kind="stable")
            codes[order] = np.concatenate([_unpack(told[1, s], np.uint8) for s in np.unique(shard)] or [np.empty(0, np.uint8)])
            share = (counts + 1) / (trained + distinct + 1)
            follows = np.where(codes > 0, 10 ** (-STEP * (codes.astype(float) - 1)), 0.0)[of]
            tokens = block["tokens"]
            context = np.concatenate([[0], counts[tokens[:-1]]])
            weight = np.where((of >= 0) & (context > 0), pair_weight, 0.0)
            starts = np.concatenate([[0], block["ends"][:-1]])
            by_text = lambda values: np.add.reduceat(values, starts)
            ids = pa.ipc.open_stream(row["doc_ids"]).read_all().column(0).combine_chunks()
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(np.diff(block["ends"], prepend=0)), pa.array(by_text((counts[tokens] > 0).astype(np.int64))),
                pa.array(by_text(np.log10(share)[tokens])), pa.array(by_text(np.log10(weight * follows + (1 - weight) * share[tokens]))),
            ], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = map_batches(coded.drop("trained").join(answers, "block"), score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(trained).cast("long"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; one fold of seven is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = score_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), (~held_out).alias("train")))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
