"""Near-duplicate documents by MinHash with tensored banding.

Two collections of ``half`` short signatures each are computed for a document;
every pair of one from either makes the key of a hash table. So ``half`` squared
tables cost only twice ``half`` signatures. Documents that meet in a table are
candidates, and full shingle sets decide whether they are linked.

Documents with equal sets stand in for each other from the start. In a table,
all members of a bucket are first compared with its smallest one, which joins
most of them. Where groups that are still apart share a bucket, its members then
take turns: those whose turn it is are compared with all of the other groups
that had none yet. Each turn has 16 times as many as the one before, so their
number grows with the logarithm of the largest bucket. In the end any two
documents that share a bucket were compared, or are in one group anyway. Most
comparisons end at a few parity bits, which give a lower bound of the number of
shingles that only one of two texts has; the full sets decide the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import Cache, map_batches, read_table, stored, texts_of

BLANKS = b" \t\n\x0b\f\r"


def shingle_set(text: str, size: int, hashes: dict) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``size`` words. A-Z are
    lower-cased; a text of fewer words is one shingle; without words it has none."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - size + 1)
    mixed = np.full(n, min(size, len(h)), np.uint64)
    for i in range(min(size, len(h))):
        mixed = (mixed ^ h[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def half_keys(shingles: np.ndarray, half: int, rows: int, seed: int = 11) -> np.ndarray:
    """``2 * half`` keys, each a hash of ``rows`` minhashes."""
    rng = np.random.default_rng(seed)
    a, b = rng.integers(1, 2**63, (2, 2 * half * rows), dtype=np.uint64)
    a |= np.uint64(1)
    least = np.full(len(a), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, ((shingles[i:i + 4096, None] ^ b) * a).min(axis=0))
    least = (least >> np.uint64(20)).reshape(2 * half, rows)
    key = np.arange(2 * half, dtype=np.uint64)
    for r in range(rows):
        key = (key ^ least[:, r]) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def _measure(docs: DataFrame, size: int, half: int, rows: int) -> DataFrame:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Cache(xxhash.xxh3_64_intdigest)
        for b in parts:
            sets = [shingle_set(t, size, hashes) for t in texts_of(b.column(1))]
            yield pa.RecordBatch.from_arrays([
                b.column(0), pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([half_keys(s, half, rows) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "same", "halves"])

    return map_batches(docs, batches, "doc_id long, n_shingles long, same binary, halves array<long>")


def parities(texts: DataFrame, size: int) -> DataFrame:
    """(id, weight, bits): how many shingles a text has, and for each of 512
    parts of the hash space whether their number in it is odd. Two texts differ
    in at least as many shingles as in bits."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Cache(xxhash.xxh3_64_intdigest)
        for b in parts:
            sets = [shingle_set(t, size, hashes) for t in texts_of(b.column(1))]
            bits = [np.packbits(np.bincount((s >> np.uint64(55)).astype(np.int64), minlength=512).astype(np.uint8) & 1).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(map(len, sets), pa.int64()), pa.array(bits, pa.list_(pa.int64()))], names=["id", "weight", "bits"])

    return map_batches(texts.select("doc_id", "text"), batches, "id long, weight long, bits array<long>")


def components(edges: DataFrame) -> DataFrame:
    """(id, root) for every end of ``edges`` (a, b): the smallest id it is connected with.

    Each round moves every vertex to its smallest neighbour, twice, and goes on
    with the edges between what remains; the smallest id of a component never moves.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b"), F.col("a")))
    labels = None
    while True:
        near = stored(both(edges).groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("to")), "nearest")
        moved = stored(near.join(near.select(F.col("id").alias("to"), F.col("to").alias("root")), "to").select("id", "root"), "moved")
        if labels is None:
            labels = moved
        else:
            labels = stored(labels.join(moved.select(F.col("id").alias("root"), F.col("root").alias("next")), "root", "left").select(
                "id", F.coalesce("next", "root").alias("root")), "labels")
        at = lambda end: moved.select(F.col("id").alias(end), F.col("root").alias(f"{end}_root"))
        edges = stored(edges.join(at("a"), "a").join(at("b"), "b").where("a_root != b_root").select(
            F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return labels


def followed(roots: DataFrame, moved: DataFrame) -> DataFrame:
    """``roots`` (id, root) after some of the groups, or ids without one, have ``moved`` (id, root)."""
    old = roots.join(moved.select(F.col("id").alias("root"), F.col("root").alias("next")), "root", "left").select(
        "id", F.coalesce("next", "root").alias("root"))
    return old.union(moved.join(roots, "id", "left_anti").select("id", "root"))


def marked(docs: DataFrame, ids: DataFrame, bits: int = 2**25) -> DataFrame:
    """``docs`` with a column ``__named``: true where doc_id is among ``ids``, and
    for few others. A bitmap of hashed ids, whose size is fixed by ``bits``, goes
    to all workers, so that no text moves for this."""
    mark = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(bits))
    part, place = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    marks = ids.groupBy(part.alias("__part")).agg(F.bitmap_construct_agg(place).alias("__marks"))
    byte = F.conv(F.hex(F.substring("__marks", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    named = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return docs.withColumn("__part", part).join(F.broadcast(marks), "__part", "left").withColumn("__named", named).drop("__part", "__marks")


def pick(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among the distinct ``ids``. Most others
    are held back before the join moves any."""
    # An inner join, as Spark would move a semi join ahead of the bitmap.
    return marked(docs, ids).where("__named").drop("__named").join(ids, "doc_id")


def leave_out(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not among the distinct ``ids``, or null.
    Most of them stay where they are: only rows that the bitmap marks are joined."""
    told = marked(docs, ids)
    # No anti join, as Spark would move it ahead of the bitmap.
    unsure = told.where("__named").join(ids.withColumn("__out", F.lit(True)), "doc_id", "left").where("__out is null").drop("__out")
    return told.where("not __named").unionByName(unsure).drop("__named")


def linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose full shingle sets overlap enough. The
    texts travel and not their sets, which take several times the space, and
    only those that the pairs name."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Cache(xxhash.xxh3_64_intdigest)
        for b in parts:
            close = []
            for x, y in zip(b.column(2), b.column(3)):
                one, other = (shingle_set(t.as_py(), size, hashes) for t in (x, y))
                common = len(np.intersect1d(one, other, assume_unique=True))
                close.append(100 * common >= percent * (len(one) + len(other) - common))
            yield b.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    needed = lambda end: pick(texts.select("doc_id", "text"), pairs.select(F.col(end).alias("doc_id")).distinct())
    of = lambda end: needed(end).select(F.col("doc_id").alias(end), F.col("text").alias(f"{end}_text"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "a_text", "b_text")
    return map_batches(both, batches, "a long, b long").distinct()


def find_groups(docs: DataFrame, size: int = 5, percent: int = 80, half: int = 7, rows: int = 3) -> DataFrame:
    """Group near duplicates: (doc_id, n_shingles, component_id, kept, same) for each row.

    Documents are linked if ``percent`` of the union of their sets of
    ``size``-word shingles is common. ``component_id`` is the smallest doc_id
    reachable over links. Texts without words have an empty set and stand
    alone, as do rows without doc_id (their component is null, and they are
    kept). Rows that repeat a doc_id count as one document. ``same`` is a
    digest of the set. With the defaults, a pair at exactly the least overlap
    meets in one of the 49 tables with a chance of 0.987, a closer one with more.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = stored(_measure(docs, size, half, rows), "shingles")
    classes = stored(measured.where("n_shingles > 0 and doc_id is not null").groupBy("same").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("halves").alias("halves")), "classes")
    # A pair can only meet in tables made of signatures that both have, so those of a single document go first.
    halves = classes.select("id", "n", F.posexplode("halves").alias("i", "h"))
    several = halves.groupBy("h").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("h")
    left = halves.join(several, "h").groupBy("id").agg(F.first("n").alias("n"), F.collect_list(F.struct("i", "h")).alias("halves"))
    of = lambda wanted: F.filter("halves", lambda x: (x["i"] < half) == wanted)
    tables = F.flatten(F.transform(of(True), lambda x: F.transform(of(False), lambda y: F.xxhash64(x["h"], y["h"]))))
    buckets = left.select("id", "n", F.explode(tables).alias("key"))
    shared = buckets.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("key")
    met = stored(buckets.join(shared, "key").select("key", "id", "n"), "buckets")
    pairs = met.join(met.groupBy("key").agg(F.min(F.struct("id", "n")).alias("c")), "key").select(
        F.col("c.id").alias("a"), F.col("id").alias("b"), F.col("c.n").alias("an"), F.col("n").alias("bn"))
    texts = stored(pick(docs.where("text is not null"), met.select(F.col("id").alias("doc_id")).distinct()), "candidate-texts")
    roots, tried, turn = None, None, 0
    # A bucket's members take their turns in the order of a hash: 15 in the first, then 240 and so on.
    place = F.pmod(F.xxhash64("key", "id"), F.lit(2**30)) / 2**30 * F.col("size")
    waiting = met.join(met.groupBy("key").agg(F.count("id").alias("size")), "key").select(
        "key", "id", "n", F.col("id").alias("root"), F.floor(F.log2(place + 1) / 4).alias("turn"))
    while True:
        pairs = pairs.where("a != b").where(F.least("an", "bn") * 100 >= percent * F.greatest("an", "bn")).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        if not pairs.isEmpty():
            tried = pairs if tried is None else tried.union(pairs)
            found = stored(linked(pairs, texts, size, percent), "links")
            if not found.isEmpty():
                if roots is None:
                    roots = moved = components(found)
                else:
                    at = lambda end: roots.select(F.col("id").alias(end), F.col("root").alias(f"{end}_root"))
                    moved = components(found.join(at("a"), "a", "left").join(at("b"), "b", "left").select(
                        F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b")))
                    roots = stored(followed(roots, moved), "roots")
                waiting = waiting.join(moved.select(F.col("id").alias("root"), F.col("root").alias("next")), "root", "left").select(
                    "key", "id", "n", F.coalesce("next", "root").alias("root"), *waiting.columns[4:])
        apart = waiting.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("key")
        waiting = waiting.join(apart, "key")
        waiting = stored(waiting if turn else waiting.join(parities(texts, size), "id").select("key", "id", "n", "root", "turn", "weight", "bits"), "waiting")
        if waiting.isEmpty():
            break
        end = lambda e: [F.col(c).alias(e + x) for c, x in (("id", ""), ("n", "n"), ("root", "_root"), ("weight", "_weight"), ("bits", "_bits"))]
        now, others = waiting.where(F.col("turn") == turn).select("key", *end("a")), waiting.where(F.col("turn") >= turn).select("key", *end("b"))
        differ = sum((F.bit_count(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i])) for i in range(8)), F.lit(0))
        pairs = now.join(others, "key").where("a_root != b_root").where(
            differ * (100 + percent) <= (F.col("a_weight") + F.col("b_weight")) * (100 - percent)).select("a", "b", "an", "bn")
        turn += 1
        waiting = waiting.where(F.col("turn") >= turn)
    grouped = measured.join(classes.select("same", "id"), "same", "left")
    if roots is not None:
        grouped = grouped.join(roots, "id", "left").withColumn("id", F.coalesce("root", "id"))
    component = F.coalesce("id", "doc_id")
    return grouped.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"), "same").withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return find_groups(read_table(spark, folder, "documents"), size=2).select("doc_id", "n_shingles", "component_id", "kept")


def without_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group, the one of the smallest doc_id, with all columns.
    Of rows that repeat a doc_id one stays; rows without doc_id all stay."""
    groups = stored(find_groups(docs, size, percent).where("doc_id is not null").select("doc_id", "kept"), "groups")
    kept = leave_out(docs, groups.where("not kept").select("doc_id").distinct())
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        kept = leave_out(kept, repeated).unionByName(pick(kept, repeated).dropDuplicates(["doc_id"]))
    return kept.select(*[f"`{c}`" for c in docs.columns])
