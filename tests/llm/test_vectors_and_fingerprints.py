"""Hard negatives, whitening and SimHash groups against brute-force versions,
over small tables made up here, odd rows included."""

import random

import numpy as np
import pytest
import xxhash

from clicklens.llm import eigen, fingerprints, hard_negatives, whitening

VECTORS = "vec_id long, label int, embedding array<double>, score string"


@pytest.fixture(scope="module")
def clustered():
    """Vectors around 40 centres, a third of them equal, and odd rows."""
    r = np.random.default_rng(4)
    centres = r.normal(size=(40, 6))
    x = centres[r.integers(0, 40, 900)] + r.normal(0, 0.05, (900, 6))
    x[300:600] = x[300]
    rows = [(i, int(r.integers(0, 4)), v.tolist(), "clashing name") for i, v in enumerate(x)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0], [1.0, None, 1.0, 1.0, 1.0, 1.0], [nan] * 6, [inf] + [1.0] * 5]
    rows += [(2000 + 100 * i, 1, v, None) for i, v in enumerate(odd)]
    return rows + [rows[0], rows[100], (None, 1, [1.0] * 6, None), (3000, None, [1.0] * 6, None)]


def brute_negatives(rows, every):
    rows = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, label, v, _ in rows
            if i is not None and label is not None and v and len(v) == 6 and all(c is not None and np.isfinite(c) for c in v)}
    found = set()
    for a, (label, v) in rows.items():
        if a % every == 0:
            order = sorted(((-int(v @ w), i, other) for i, (other, w) in rows.items() if i != a))
            for score, p, _ in [o for o in order if o[2] == label][:5]:
                inside = [(s, i) for s, i, other in order if other != label and -30 * score <= -100 * s <= -90 * score][:10]
                found |= {(a, p, n, i, -score, -s) for n, (s, i) in enumerate(inside, 1)}
    return found


def test_hard_negatives_match_brute_force(spark, clustered, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)  # several blocks on a branch
    vectors = hard_negatives.labelled_vectors(spark.createDataFrame(clustered, VECTORS), "vec_id", "label", "embedding")
    rows = hard_negatives.mine(vectors, vectors.where("vec_id % 20 = 0")).collect()
    assert len(rows) == len(set(rows)) > 0
    assert set(map(tuple, rows)) == brute_negatives(clustered, 20)
    assert hard_negatives.mine(vectors.limit(0), vectors).collect() == []


def test_ranges_rule_branches_out_but_none_that_is_needed():
    r = np.random.default_rng(5)
    x = np.repeat(r.normal(0, 100, (8, 6)), 50, axis=0) + r.normal(0, 1, (400, 6))
    tree = hard_negatives.Tree.of(x[::7], 8)
    branch, _ = tree.place(x)
    tree.root.widen(x, branch)
    scores = x[::50] @ x.T
    low = np.sort(scores, axis=1)[:, -5]
    needed = tree.root.may_hold(x[::50], low, np.full(8, np.inf))
    assert needed.sum() <= 16 < needed.size
    assert all(needed[i, branch[j]] for i, j in zip(*np.nonzero(scores >= low[:, None])))


@pytest.mark.parametrize("size", [1, 2, 5, 30])
def test_leading_eigenvectors(size):
    a = np.random.default_rng(size).normal(size=(size, size))
    for matrix in (a @ a.T, np.eye(size) * 3, np.outer(a[0], a[0]), np.zeros((size, size))):
        values, vectors = eigen.leading_pairs(matrix, 4)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12 * size * 10)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10)


def test_whitening_matches_dense_algebra(spark, clustered):
    rows = whitening.whiten(spark.createDataFrame(clustered, VECTORS), "vec_id", "embedding", 3).collect()
    kept = [(i, v) for i, _, v, _ in clustered if v and len(v) == 6 and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(1024 * np.array([v for _, v in kept])).astype(int) + 100_000
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    key = lambda i: -1 if i is None else i
    for c in range(3):
        mine = sorted((key(r.vec_id), abs(r.whitened)) for r in rows if r.component == c + 1)
        assert np.allclose(mine, sorted((key(i), abs(w)) for (i, _), w in zip(kept, expected[:, c])), atol=1e-8)
    deviations = sorted(int(((n * v - x.sum(0)) ** 2).sum()) for v in x)
    assert sorted(r.deviation for r in rows if r.component == 1) == deviations
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    assert np.isclose(sum({r.component: r.explained for r in rows}.values()), values[::-1][:3].sum() / values.sum())


def test_whitening_of_large_entries_equal_rows_and_none(spark):
    frame = lambda vs: spark.createDataFrame([(i, v) for i, v in enumerate(vs)], "vec_id long, embedding array<double>")
    run = lambda vs: whitening.whiten(frame(vs), "vec_id", "embedding").collect()
    assert run([]) == run([None]) == run([[1.0, 2.0]]) == run([[1.0, 2.0]] * 5) == []
    large = run([[2.0**50, 1.0], [0.0, 1.0], [1.0, 1.0]])
    assert {r.component for r in large} == {1} and {r.deviation for r in large} == {None} and large[0].identity_error < 1e-9


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_roots(marks):
    """The smallest place reachable over marks that differ in two bits or fewer."""
    roots = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            least = min(roots[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 2)
            changed, roots[i] = changed or least < roots[i], min(least, roots[i])
    return roots


def test_fingerprints_and_groups_match_brute_force(spark):
    r = random.Random(6)
    base = [f"w{r.randrange(500)}" for _ in range(400)]
    texts = [None, "", " \t\n", "one", "One two", "é 日本 😀 a b", "a b c " * 50, " ".join(base), " ".join(base).upper()]
    for _ in range(60):
        near = list(base)
        near[r.randrange(400)] = "changed"
        texts += [" ".join(near), " ".join(r.choices(base, k=5))]
    texts.append(" ".join(r.choices(base, k=70_000)))
    rows = fingerprints.find_alike(spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, fp string")).collect()
    found = {x.doc_id: x for x in rows}
    marks = [brute_fingerprint(t) for t in texts]
    assert [int(found[i].fingerprint, 16) for i in range(len(texts))] == marks
    assert [found[i].component_id for i in range(len(texts))] == brute_roots(marks)
    assert fingerprints.find_alike(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    odd = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "c d"), (None, "e f")], "doc_id long, text string")
    assert sorted(str(x.component_id) for x in fingerprints.find_alike(odd).collect()) == ["7", "7", "7", "None"]


@pytest.mark.parametrize("thresholds", [[0, 0, 0], [1, 0], [2, -1], [1, 0, -1]])
def test_links_connect_all_close_fingerprints_in_crowded_groups_too(spark, thresholds):
    r = random.Random(7)
    marks = {r.getrandbits(64) for _ in range(60)}
    centre = r.getrandbits(64)
    marks |= {centre ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) ^ (r.getrandbits(2) << 5) for _ in range(250)}
    marks = sorted(marks)
    signed = [int(np.array(m, np.uint64).view(np.int64)) for m in marks]
    split = np.array_split(np.arange(64), len(thresholds))
    groups = [(g.tolist(), t) for g, t in zip(split, thresholds) if t >= 0]
    edges = fingerprints.links(spark.createDataFrame([(m,) for m in signed], "fp long"), groups).collect()
    place, mask = {m: i for i, m in enumerate(signed)}, 2**64 - 1
    assert all(((e.a ^ e.b) & mask).bit_count() <= 2 for e in edges)
    roots = list(range(len(marks)))
    for _ in range(len(marks)):
        before = list(roots)
        for e in edges:
            a, b = place[e.a], place[e.b]
            roots[a] = roots[b] = min(roots[a], roots[b])
        if roots == before:
            break
    assert roots == brute_roots(marks)


def test_thresholds_cost_least():
    assert fingerprints.allocate([[0, 5, 9], [0, 1, 3]], 1) == (8.0, [0, 1])
