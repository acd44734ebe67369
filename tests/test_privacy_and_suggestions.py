"""Suggestions, released logs, forgotten cookies and bulk loads, against SQL or
plain Python."""

import glob
import hashlib
import hmac
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clicklens.operators import keys, privacy
from clicklens.operators.suggestions import search_suggestions
from clicklens.plans import clicklog, sequences
from clicklens.sources.batches import Batches
from tests.conftest import assert_matches_sql, assert_same_rows, duck, rows_of


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_suggestions_match_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(clicklog.search_suggestions(spark, folder), folder, clicklog.SEARCH_SUGGESTIONS_SQL)


def test_suggestions_count_cookies_and_break_ties_by_text(spark):
    rows = [("a", "[Tea]"), ("b", "[ tea ]"), ("a", "[tea]"), ("a", "[tee]"), ("c", "[tee]"), ("a", "[te]"),
            ("a", "[]"), ("b", "[]"), ("", "[te]"), (None, "[te]"), ("b", "te"), ("b", None)]
    found = rows_of(search_suggestions(spark.createDataFrame(rows, "user_id string, keywords string")))
    expected = [(p, i + 1, s, 2) for p in ("t", "te") for i, s in enumerate(("tea", "tee"))] + [("tea", 1, "tea", 2), ("tee", 1, "tee", 2)]
    assert_same_rows(found, expected)


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_released_rows_match_sql_with_one_person_for_each_cookie(spark, tables, request, monkeypatch):
    folder = request.getfixturevalue(tables)
    secret = b"made up for this test"
    monkeypatch.setattr(privacy, "token_bytes", lambda n: secret)
    expected = [(*r[:2], hmac.new(secret, r[2].encode(), hashlib.sha256).hexdigest(), *r[3:]) for r in duck(folder, clicklog.RELEASED_CLICKS_SQL)]
    assert_same_rows(rows_of(clicklog.release_click_log(spark, folder)), expected)


def test_two_releases_cannot_be_linked(spark):
    log = spark.createDataFrame([("u", "[q]")], "user_id string, keywords string").selectExpr(
        "*", "current_date() AS log_day", "'10:00:00' AS logtime", "1 AS url_rank", "1 AS click_order", "'http://x/y' AS url")
    first, second = (privacy.releasable_clicks(log, k=1).first() for _ in range(2))
    assert first.person != second.person and first.host == second.host == "x"


def test_a_forgotten_cookie_leaves_every_store(spark, tmp_path):
    cookie = "0000000000000042"
    notes = [cookie, f"id={cookie};", f"1{cookie}", f"{cookie}7", f"1{cookie} {cookie}", None, "", "x", "x"]
    tables = {
        "notes": spark.createDataFrame([(i, t) for i, t in enumerate(notes)], "n long, text string"),
        "empty": spark.createDataFrame([], "text string"),
        "numbers": spark.createDataFrame([(42,), (42,)], "n long"),
    }
    store = Batches(spark, str(tmp_path / "stores"))
    assert rows_of(privacy.forget(tables, cookie, store)) == [("notes", 3, 6), ("empty", 0, 0), ("numbers", 0, 2)]
    assert sorted(r.n for r in store.read("notes", tables["notes"].schema, last=True).collect()) == [2, 3, 5, 6, 7, 8]
    assert rows_of(privacy.forget(tables, cookie, store)) == [("notes", 0, 6), ("empty", 0, 0), ("numbers", 0, 2)]
    # A run that stops before all tables are written leaves the published state.
    broken = dict(tables, empty=tables["notes"].select(F.raise_error(F.lit("stopped")).alias("text")))
    with pytest.raises(Exception):
        privacy.forget(broken, "7", Batches(spark, str(tmp_path / "other")))
    assert Batches(spark, str(tmp_path / "other")).recorded() == {}


def test_forgetting_counts_all_rows_that_mention_the_cookie(spark, sf):
    found = {r.store: (r.removed, r.kept) for r in clicklog.forget_cookie(spark, sf).collect()}
    for name in clicklog.STORES:
        texts = [c for c, kind in duck(sf, f"SELECT column_name, column_type FROM (DESCRIBE {name})") if kind == "VARCHAR"]
        seen = " OR ".join(f"coalesce(regexp_matches({c}, '(^|[^0-9])0000000412093577($|[^0-9])'), false)" for c in texts)
        assert [found[name]] == duck(sf, f"SELECT count(*) FILTER ({seen}), count(*) FILTER (NOT ({seen})) FROM {name}")


def test_bulk_load_matches_sql_and_repeats(spark, tiny, sf, tmp_path):
    assert_matches_sql(sequences.bulk_load_click_store(spark, sf, str(tmp_path / "a")), sf, sequences.BULK_LOAD_CLICK_STORE_SQL)
    first = rows_of(sequences.bulk_load_click_store(spark, tiny, str(tmp_path / "b")))
    assert_same_rows(rows_of(sequences.bulk_load_click_store(spark, tiny, str(tmp_path / "b"))), first)


def test_files_of_the_click_store_are_sorted_and_apart(spark, sf, tmp_path):
    store = Batches(spark, str(tmp_path))
    keys.load_click_store(spark.read.parquet(f"{sf}/log_lines.parquet"), store, 20)
    ranges = []
    for path in glob.glob(f"{tmp_path}/clicks/**/*.parquet", recursive=True):
        found = pq.ParquetFile(path).read(["row_key"]).column(0).to_pylist()
        assert found == sorted(found)
        assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression != "UNCOMPRESSED"
        ranges.append((found[0], found[-1], os.path.dirname(path)))
    ranges.sort()
    assert len({folder for *_, folder in ranges}) == 20
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert store.read("rejects", spark.createDataFrame([], "reason string").schema).where("reason IS NULL").count() == 0
