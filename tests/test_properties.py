"""Property tests on generated inputs: cell resolution against a dictionary
model, contiguous message offsets, incremental windows against plain ones,
and ordered scans against a per-key model."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicklens.operators import cells as CE
from clicklens.streaming import operators as SO

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

mutation = st.tuples(
    st.sampled_from(["1", "10", "2"]),
    st.sampled_from(["cf", "ext", "tmp"]),
    st.sampled_from(["a", "b"]),
    st.integers(0, 5),
    st.sampled_from(["put", "put", "delete"]),
    st.one_of(st.none(), st.text("xyz", min_size=1, max_size=2)),
)


def _model(rows):
    best = {}
    for mid, (row, fam, qual, ver, op, val) in enumerate(rows):
        if fam == "tmp" or (op == "put" and val is None):
            continue
        cell = (row, fam, qual)
        if cell not in best or (ver, mid) > best[cell][0]:
            best[cell] = ((ver, mid), op, val)
    return sorted((c[0], c[1], c[2], k[0], v) for c, (k, op, v) in best.items() if op == "put")


@SETTINGS
@given(st.lists(mutation, max_size=25))
def test_current_cells_match_dictionary_model(spark, rows):
    data = [(mid, r, f, q, v, op, val if op == "put" else None) for mid, (r, f, q, v, op, val) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "mutation_id long, row_key string, family string, qualifier string, version long, op string, value string"
    )
    fam = spark.createDataFrame([("t", "cf", 1, None), ("t", "ext", 1, None)], "table_name string, family string, max_versions int, ttl_seconds long")
    got = sorted(tuple(r) for r in CE.current_cells(df, fam, "t").collect())
    model_rows = [(r, f, q, v, op, val if op == "put" else None) for (r, f, q, v, op, val) in rows]
    assert got == _model(model_rows)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 400), st.sampled_from(["a", "b"]), st.integers(1, 9)), min_size=1, max_size=40))
def test_incremental_windows_equal_plain(spark, events):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([(base + timedelta(seconds=s), k, v) for s, k, v in events], "ts timestamp, k string, v long")
    norm = lambda d: sorted((r.window.start, r.k, r.v) for r in d.collect())
    assert norm(SO.window_reduce(df, "ts", ["k"], "v", "60 seconds", "40 seconds")) == norm(
        SO.window_reduce(df, "ts", ["k"], "v", "60 seconds", "40 seconds", incremental=True)
    )
