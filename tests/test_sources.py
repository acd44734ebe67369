"""Sources and sinks by round trip: JSON with an inferred schema, ORC,
delimited text into a catalog table, text output, key-sorted files, SQL over
named DataFrames."""

import glob
import json
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import types as T

from clicklens.operators import relational as R
from clicklens.sources import tables as TB


def _dir(scratch):
    return tempfile.mkdtemp(prefix="run-", dir=scratch)


def test_json_types_and_bounds_of_a_range(spark, scratch):
    """A missing and a null age, both bounds, and their neighbours outside."""
    ages = {"none": None, "below": 12.5, "low": 13, "high": 19, "above": 19.01}
    path = os.path.join(_dir(scratch), "rows.json")
    with open(path, "w") as f:
        f.writelines(json.dumps({"case": c, "age": a}) + "\n" for c, a in ages.items())
        f.write('{"case": "missing", "tags": ["x"]}\n')
    df = TB.read_json(spark, path)
    assert {f.name: f.dataType.simpleString() for f in df.schema.fields} == {"age": "double", "case": "string", "tags": "array<string>"}
    assert sorted(r.case for r in R.between(df, "age", 13, 19).collect()) == ["high", "low"]


def test_orc_round_trip(spark, scratch, sf):
    out = os.path.join(_dir(scratch), "orc")
    src = TB.load(spark, sf, "cookie_labels")
    src.write.orc(out)
    assert sorted(map(tuple, TB.read_orc(spark, out).collect())) == sorted(map(tuple, src.collect()))


def test_create_load_scan_describe(spark, scratch):
    base = _dir(scratch)
    txt = os.path.join(base, "parts.txt")
    with open(txt, "w") as f:
        f.write("7\tkeel\n8\tmast\n9\tsail\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    TB.create_table(spark, "parts_test", schema, os.path.join(base, "parts_table"))
    TB.load_table(spark, TB.read_delimited(spark, txt, schema), "parts_test")
    assert sorted(map(tuple, TB.scan_table(spark, "parts_test").collect())) == [(7, "keel"), (8, "mast"), (9, "sail")]
    desc = {(r.table_name, r.column_name, r.data_type) for r in TB.describe_tables(spark, "parts_test").collect()}
    assert desc == {("parts_test", "id", "int"), ("parts_test", "name", "string")}
    got = TB.run_sql(spark, "SELECT name FROM s WHERE id >= 8", s=TB.scan_table(spark, "parts_test"))
    assert sorted(r.name for r in got.collect()) == ["mast", "sail"]
    spark.sql("DROP TABLE parts_test")


def test_text_and_ranged_writers(spark, scratch, sf):
    base = _dir(scratch)
    df = TB.load(spark, sf, "cookie_labels").select("user_id", "is_robot")
    TB.write_text(df, os.path.join(base, "text"))
    lines = sorted(r.value for r in spark.read.text(os.path.join(base, "text")).collect())
    assert lines == sorted(f"{r.user_id}\t{r.is_robot}" for r in df.collect())
    TB.write_ranged(df, os.path.join(base, "ranged"), ["user_id"], 4)
    files = sorted(glob.glob(os.path.join(base, "ranged", "*.parquet")))
    ranges = []
    for f in files:
        keys = pq.read_table(f, columns=["user_id"]).column(0).to_pylist()
        if keys:
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
