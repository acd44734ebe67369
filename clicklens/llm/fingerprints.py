"""Near-duplicate texts by SimHash, found by the general pigeonhole principle.

A text's fingerprint has a bit for each place of the 64-bit hashes of its
shingles: 1 where most hashes have one. Texts are linked if few bits differ.

The bits are split into groups, and each group gets a threshold of its own. If
the thresholds plus one add up to one more than the bits that may differ, then
two linked fingerprints are within the threshold in at least one group, so it
is enough to look there. Bits that rise and fall together share a group, since
they tell less apart. Dynamic programming picks the thresholds, and with them
the groups, that leave the fewest comparisons; a threshold of -1 skips a group.

Where so many fingerprints agree in a group that comparing them costs more than
naming all neighbours of each, they are linked by their neighbours instead: two
fingerprints differ in at most two bits if and only if some number is within
one bit of both. No more than 65 fingerprints can share such a number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import map_batches, read_table, stored, texts_of
from clicklens.llm.near_duplicates import components
from clicklens.llm.vectors import sum_of_matrices

BITS = 64
DIFFERENT = 2  # bits in which linked fingerprints may differ
NEIGHBOURS = BITS + 1  # numbers within one bit of a fingerprint, itself included


def fingerprint(text: str, size: int = 3) -> int:
    """The majority of each bit over the XXH64 hashes (seed 42) of all shingles
    of ``size`` words, repeats included. A-Z are lower-cased; fewer words make
    one shingle; without words the fingerprint is 0."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, n = b" ".join(words), max(1, len(words) - size + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    first, last = np.r_[0, ends][:n].tolist(), (ends[len(words) - n:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, n, 65_536):
        hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(first[i:i + 65_536], last[i:i + 65_536])), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """(doc_id, fp) for each row; ``fp`` is the fingerprint as a signed long."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts:
            marks = np.array([fingerprint(t, size) for t in texts_of(b.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(marks.view(np.int64))], names=["doc_id", "fp"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), batches, "doc_id long, fp long")


def group_bits(alike: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bits into ``groups`` of about equal size. Each begins with the
    free bit that is tied most closely to others and takes in, one by one, the
    bit most closely tied to its own."""
    tied, free, found = np.abs(alike) * (1 - np.eye(len(alike))), list(range(len(alike))), []
    for left in range(groups, 0, -1):
        mine = [max(free, key=lambda b: tied[b, free].max(initial=0))]
        free.remove(mine[0])
        for _ in range(-(-(len(free) + 1) // left) - 1):
            mine.append(max(free, key=lambda b: tied[b, mine].sum()))
            free.remove(mine[-1])
        found.append(mine)
    return found


def as_mask(bits: list[int]) -> int:
    """The bits as a signed long."""
    return int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 up, one for each group, that add up to ``total`` and
    cost least. ``costs[i][t + 1]`` is the cost of threshold ``t`` in group i."""
    best = {0: (0.0, [])}
    for cost in costs:
        step = {}
        for so_far, (spent, chosen) in best.items():
            for t, c in enumerate(cost, start=-1):
                option = (spent + c, chosen + [t])
                if so_far + t not in step or option < step[so_far + t]:
                    step[so_far + t] = option
        best = step
    return best[total]


def choose_groups(fingerprints: DataFrame) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each group to search, by counts over all distinct
    fingerprints ``fp``: two or three groups, whichever leave less work."""

    def together(batch: pa.RecordBatch) -> np.ndarray:
        marks = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
        signs = np.unpackbits(marks, axis=1, bitorder="little").astype(float) * 2 - 1
        ones = np.c_[signs, np.ones(len(signs))]
        return ones.T @ ones

    sums = sum_of_matrices(fingerprints.select("fp"), together, BITS + 1)
    n = max(sums[-1, -1], 1)
    mean = sums[-1, :-1] / n
    spread = np.sqrt(np.maximum(1 - mean**2, 1e-9))
    splits = [group_bits((sums[:-1, :-1] / n - np.outer(mean, mean)) / np.outer(spread, spread), m) for m in (2, 3)]
    groups = [g for split in splits for g in split]
    parts = F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(as_mask(g))).alias("part")) for i, g in enumerate(groups)])
    pairs = {r.i: float(r.pairs) for r in fingerprints.select(F.explode(parts).alias("p")).groupBy("p.i", "p.part").count().groupBy("i").agg(
        F.sum(F.col("count") * F.col("count").cast("double")).alias("pairs")).collect()}
    # How much likelier two fingerprints are to differ in a bit than to agree in it.
    odds = (1 - mean**2) / (1 + mean**2)
    options, at = [], 0
    for split in splits:
        costs = []
        for g in split:
            one, equal = odds[g].sum(), pairs.get(at, 0.0)
            near = [equal, equal * (1 + one), equal * (1 + one + one**2 / 2)]
            probes = [1, 1 + len(g), 1 + len(g) + len(g) * (len(g) - 1) / 2]
            costs.append([0.0] + [n * p + c for p, c in zip(probes, near)])
            at += 1
        cost, thresholds = allocate(costs, DIFFERENT - len(split) + 1)
        options.append((cost, [(g, t) for g, t in zip(split, thresholds) if t >= 0]))
    return min(options, key=lambda o: o[0])[1]


def links(fingerprints: DataFrame, groups: list[tuple[list[int], int]]) -> DataFrame:
    """Edges (a, b) between distinct fingerprints ``fp`` that connect all that
    differ in two bits or fewer, and no others."""

    def parts(i: int, bits: list[int], threshold: int) -> Column:
        """The parts of group ``i`` within ``threshold`` bits of a fingerprint's own."""
        changes = F.array(*[F.lit(as_mask(list(c))) for r in range(threshold + 1) for c in combinations(bits, r)])
        part = F.col("fp").bitwiseAND(F.lit(as_mask(bits)))
        return F.transform(changes, lambda c: F.struct(F.lit(i).alias("i"), part.bitwiseXOR(c).alias("part")))

    own = [parts(i, bits, 0)[0] for i, (bits, _) in enumerate(groups)]
    asked = [parts(i, bits, threshold) for i, (bits, threshold) in enumerate(groups)]
    keyed = fingerprints.select(F.col("fp").alias("b"), F.explode(F.array(*own)).alias("key"))
    probes = fingerprints.select(F.col("fp").alias("a"), F.explode(F.flatten(F.array(*asked))).alias("key"))
    sizes = keyed.groupBy("key").count()
    crowded = stored(sizes.where(F.col("count") > NEIGHBOURS).select("key"), "crowded-parts")
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    sparse = keyed.join(crowded, "key", "left_anti")
    near = probes.join(sparse, "key").where((F.col("a") < F.col("b")) & (differ <= DIFFERENT)).select("a", "b")
    if not crowded.isEmpty():
        near = near.union(links_by_neighbours(probes.join(crowded, "key", "left_semi").select(F.col("a").alias("fp")).distinct()))
    return near.distinct()


def links_by_neighbours(fingerprints: DataFrame) -> DataFrame:
    """As ``links``, from the numbers within one bit of each fingerprint."""
    flips = F.array(*[F.lit(as_mask([b] if b < BITS else [])) for b in range(BITS + 1)])
    shared = fingerprints.select("fp", F.explode(F.transform(flips, lambda f: F.col("fp").bitwiseXOR(f))).alias("number"))
    met = shared.groupBy("number").agg(F.sort_array(F.collect_list("fp")).alias("fps")).where(F.size("fps") > 1)
    return met.select(F.col("fps")[0].alias("a"), F.explode(F.slice("fps", 2, NEIGHBOURS)).alias("b"))


def find_alike(docs: DataFrame, size: int = 3) -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) for each row.

    ``component_id`` is the smallest doc_id reachable over links. Null and empty
    texts have fingerprint 0 and are linked like others. Each row is a document
    of its own, also where rows repeat a doc_id; rows without doc_id are linked
    too, and have a null component only if none of theirs has an id.
    """
    marked = stored(with_fingerprints(docs, size), "fingerprints")
    classes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    edges = stored(links(classes.select("fp"), choose_groups(classes)), "fingerprint-links")
    if not edges.isEmpty():
        rooted = classes.join(components(edges).withColumnRenamed("id", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
        least = rooted.groupBy("root").agg(F.min("least").alias("least"))
        classes = rooted.select("fp", "root").join(least, "root").select("fp", "least")
    return marked.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id"))


def group_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer."""
    return find_alike(read_table(spark, folder, "documents"))
