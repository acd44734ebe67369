"""Exported JSON profiles: validation, schema discovery and conversion to
cell mutations.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps every JSON kind exactly; a body that is not valid JSON, or not an
object, is null there and is skipped. All work is built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions import columns as C

KIND_BY_TYPE_PREFIX = {
    "OBJECT": "object",
    "ARRAY": "array",
    "BOOLEAN": "boolean",
    "STRING": "string",
}

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_objects(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``fields``: map of top-level field name to VARIANT value, null
    when the body is not a valid JSON object (surrounding white space is
    allowed).

    The parser stops after the first value of a text, so the body is parsed
    as the element of a list and as the value of a field: text that follows
    the object makes one of the two invalid."""
    v = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]"))), "$[0]", "variant")
    alone = F.try_parse_json(F.concat(F.lit('{"body":'), F.col(body), F.lit("}"))).isNotNull()
    is_object = alone & F.schema_of_variant(v).startswith("OBJECT")
    return docs.withColumn(
        "fields", F.when(is_object, F.try_variant_get(v, "$", "map<string,variant>"))
    )


def kind_of(value) -> Column:
    """JSON kind of a VARIANT value: object, array, boolean, string, number,
    or null for JSON null."""
    t = F.schema_of_variant(C.col_(value))
    expr = F.when(t == "VOID", F.lit(None))
    for prefix, kind in KIND_BY_TYPE_PREFIX.items():
        expr = expr.when(t.startswith(prefix), F.lit(kind))
    return expr.otherwise(F.lit("number"))


def once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn(value)`` with ``value`` computed once, however often ``fn`` names it."""
    return F.transform(F.array(value), lambda v: fn(v))[0]


def plain_digits(text: Column) -> Column:
    """Decimal text of a double written as ``1.25E-7``, by moving its point."""
    part = lambda i: F.regexp_extract(text, r"^(-?)([0-9]+)\.([0-9]+)E(-?[0-9]+)$", i)
    digits, power = F.concat(part(2), F.regexp_replace(part(3), "0+$", "")), part(4).cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0"), F.lit("."), F.substring(digits, power + 2, F.length(digits)))
    return F.concat(part(1), F.when(power < 0, small).otherwise(large))


def number_text(value) -> Column:
    """Shortest decimal text of a JSON number (17, 17.5, 0.0001), never with an exponent."""
    plain = lambda text: F.when(text.contains("E"), plain_digits(text)).otherwise(text)
    return F.regexp_replace(once(F.try_variant_get(C.col_(value), "$", "string"), plain), r"\.0*$|(\.[0-9]*[1-9])0+$", "$1")


def scalar_text(value) -> Column:
    """Text of a string, number or boolean value; null for null, arrays and objects."""
    v = C.col_(value)
    return once(kind_of(value), lambda k: (
        F.when(k == "string", F.try_variant_get(v, "$", "string"))
        .when(k == "number", number_text(v))
        .when(k == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), "true").otherwise("false"))
    ))


def doc_fields(docs: DataFrame) -> DataFrame:
    """Per top-level field: bodies where it is non-null, bodies where it is
    JSON null, and the sorted JSON kinds of its non-null values."""
    fields = parse_objects(docs).where(F.col("fields").isNotNull())
    kv = fields.select("doc_id", F.explode("fields").alias("field", "v")).withColumn("kind", kind_of("v"))
    return kv.groupBy("field").agg(
        F.count("kind").alias("docs"),
        F.count(F.when(F.col("kind").isNull(), 1)).alias("null_docs"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
    )


def invalid_bodies(docs: DataFrame) -> DataFrame:
    """One row: bodies that are not valid JSON objects."""
    return parse_objects(docs).agg(F.count(F.when(F.col("fields").isNull(), 1)).alias("invalid_bodies"))


def age_value(fields) -> Column:
    """``age`` as a double when it is a JSON number or a string holding a
    decimal number after trimming; null otherwise."""
    v = C.col_(fields)["age"]
    k = kind_of(v)
    s = F.trim(F.try_variant_get(v, "$", "string"))
    return (
        F.when(k == "number", F.try_variant_get(v, "$", "double"))
        .when((k == "string") & s.rlike(DECIMAL_TEXT), s.try_cast("double"))
    )


def teenagers(docs: DataFrame, low: float = 13, high: float = 19) -> DataFrame:
    """Documents whose age lies in [low, high], with their name when it is a
    string."""
    parsed = parse_objects(docs).where(F.col("fields").isNotNull())
    name = F.col("fields")["name"]
    return (
        parsed.select(
            "doc_id",
            F.when(kind_of(name) == "string", F.try_variant_get(name, "$", "string")).alias("name"),
            age_value("fields").alias("age"),
        )
        .where(F.col("age").between(low, high))
    )


def skipped_bodies(docs: DataFrame) -> DataFrame:
    """One row: bodies skipped for not being JSON objects or lacking a usable age."""
    parsed = parse_objects(docs)
    ok = F.col("fields").isNotNull() & age_value("fields").isNotNull()
    return parsed.agg(F.count(F.when(~ok | F.col("fields").isNull(), 1)).alias("skipped"))


def profile_puts(docs: DataFrame, fields=("name", "age", "city"), family: str = "cf") -> DataFrame:
    """Put mutations from valid JSON object bodies: one per listed field
    whose value is a string, number or boolean; row_key is the doc id,
    version the export time in epoch microseconds."""
    parsed = parse_objects(docs).where(F.col("fields").isNotNull())
    entries = F.array(
        *[F.struct(F.lit(f).alias("qualifier"), scalar_text(F.col("fields")[f]).alias("value")) for f in fields]
    )
    return (
        parsed.select(
            F.col("doc_id").cast("string").alias("row_key"),
            F.unix_micros("exported_at").alias("version"),
            F.explode(entries).alias("e"),
        )
        .where(F.col("e.value").isNotNull())
        .select(
            "row_key",
            F.lit(family).alias("family"),
            F.col("e.qualifier").alias("qualifier"),
            "version",
            F.lit("put").alias("op"),
            F.col("e.value").alias("value"),
        )
    )


def judged_updates(messages: DataFrame, families: list[str]) -> DataFrame:
    """Messages ``{"row": ..., "col": "family:qualifier", "v": ...}`` with the cell
    put that each holds (its version is the time of production), and ``reason``: the
    first that applies of not_an_object, bad_row, bad_column, undeclared_family and
    bad_value, or null for an accepted put.

    Persist the result before selecting by ``reason``: Spark would move the filter
    ahead of the parser and parse each payload again wherever the reason names a field."""
    parsed = parse_objects(messages, "payload")
    field = lambda name: F.col("fields")[name]
    text = lambda name: F.when(kind_of(field(name)) == "string", F.try_variant_get(field(name), "$", "string"))
    known = parsed.select(*messages.columns, "fields", text("row").alias("row_key"), text("col").alias("col"), scalar_text(field("v")).alias("value"))
    colon = F.instr("col", ":")
    family = F.substring("col", F.lit(1), colon - 1)
    reason = (
        F.when(F.col("fields").isNull(), "not_an_object")
        .when(F.coalesce("row_key", F.lit("")) == "", "bad_row")
        .when(F.coalesce(colon, F.lit(0)) == 0, "bad_column")
        .when(~family.isin(families), "undeclared_family")
        .when(F.col("value").isNull(), "bad_value")
    )
    return known.select(
        *messages.columns, "row_key", family.alias("family"), F.substring("col", colon + 1, F.length("col")).alias("qualifier"),
        F.unix_micros("produced_at").alias("version"), "value", reason.alias("reason"))


def puts_and_rejects(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accepted puts of ``judged_updates``, and the rejected messages with their reason."""
    cell = ["row_key", "family", "qualifier", "version", "value"]
    puts = judged.where("reason IS NULL").select(*cell, "part_id", "msg_offset")
    return puts, judged.where("reason IS NOT NULL").drop(*cell)


def update_messages(messages: DataFrame, families: list[str]) -> tuple[DataFrame, DataFrame]:
    """Cell puts held by update messages, and the rejected ones (see ``judged_updates``)."""
    return puts_and_rejects(judged_updates(messages, families))
