"""Versioned wide-column tables kept as a long table of cell mutations.

A cell is (row_key, family, qualifier); every mutation carries a version
(epoch microseconds) and a unique, increasing ``mutation_id``. The current
value of a cell is its mutation with the largest (version, mutation_id): a
delete hides every put it outranks and a later put revives the cell.

Resolution is a grouped ``max`` over structs, which Spark aggregates partially
inside every task, so a hot row contributes one partial result per task to the
shuffle. Row-key filters are applied before resolution and reach the Parquet
scan; value filters must come after it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.ordering import global_positions

CELL = ["row_key", "family", "qualifier"]


def declared_families(families: DataFrame, table: str) -> DataFrame:
    """Family settings (family, max_versions, ttl_seconds) declared for ``table``."""
    return (
        families.where(F.col("table_name") == table)
        .select("family", "max_versions", "ttl_seconds")
        .dropDuplicates(["family"])
    )


def family_names(families: DataFrame, table: str) -> list[str]:
    """The families declared for ``table``: part of its schema, as column names are."""
    return [r.family for r in declared_families(families, table).select("family").collect()]


def only_declared(cells: DataFrame, families: DataFrame, table: str) -> DataFrame:
    """Mutations whose family is declared for ``table``, by a filter that reaches the scan."""
    return cells.where(F.col("family").isin(family_names(families, table)))


def rejected_families(cells: DataFrame, families: DataFrame, table: str) -> DataFrame:
    """Mutations to families not declared for ``table``."""
    return cells.join(declared_families(families, table).select("family"), "family", "left_anti")


def _rank_key() -> Column:
    return F.struct(F.col("version").alias("v"), F.col("mutation_id").alias("m"))


def resolve(mutations: DataFrame) -> DataFrame:
    """Winner of every cell: (row_key, family, qualifier, version,
    mutation_id, op, value) of its largest (version, mutation_id)."""
    best = F.max(
        F.struct(
            F.col("version").alias("version"),
            F.col("mutation_id").alias("mutation_id"),
            F.col("op").alias("op"),
            F.col("value").alias("value"),
        )
    )
    return mutations.groupBy(*CELL).agg(best.alias("w")).select(*CELL, "w.*")


def usable(cells: DataFrame, families: DataFrame, table: str) -> DataFrame:
    """Declared-family mutations without null puts."""
    return only_declared(cells, families, table).where(
        ~((F.col("op") == "put") & F.col("value").isNull())
    )


def current_cells(cells: DataFrame, families: DataFrame, table: str = "user_profile") -> DataFrame:
    """Live cells with the winning put's version and value."""
    return (
        resolve(usable(cells, families, table))
        .where(F.col("op") == "put")
        .select(*CELL, "version", "value")
    )


def changes_between(cells: DataFrame, families: DataFrame, start: datetime, end: datetime, table: str = "user_profile") -> DataFrame:
    """Cells whose live value differs between two points in time: (row_key,
    family, qualifier, change, old_value, new_value), ``change`` being added,
    removed or changed. The table as of a time is made of the mutations whose
    version is not later. Both states come from one grouping of the mutations."""
    micros = lambda t: F.unix_micros(F.lit(t))
    known = usable(cells, families, table).where(F.col("version") <= micros(end))
    winner = F.struct("version", "mutation_id", "op", "value")
    live = lambda w: F.when(F.col(f"{w}.op") == "put", F.col(f"{w}.value"))
    states = known.groupBy(*CELL).agg(F.max(F.when(F.col("version") <= micros(start), winner)).alias("a"), F.max(winner).alias("b"))
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed")
    return states.select(*CELL, live("a").alias("old_value"), live("b").alias("new_value")).where(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))).select(*CELL, change.alias("change"), "old_value", "new_value")


def with_message_puts(cells: DataFrame, families: DataFrame, puts: DataFrame, table: str = "user_profile") -> DataFrame:
    """Current cells once ``puts`` from a message log (row_key, family,
    qualifier, version, value, part_id, msg_offset) are added to the table. At
    equal versions a message outranks a mutation of the table; among messages
    the larger partition wins, then the larger offset. So the order does not
    depend on when the messages are applied, nor on how often."""
    order = lambda source, part, place: F.struct("version", F.lit(source).alias("source"), part.cast("int").alias("part"), place.cast("long").alias("place"))
    mine = usable(cells, families, table).select(*CELL, order(0, F.lit(0), F.col("mutation_id")).alias("rank"), "op", "value")
    theirs = puts.select(*CELL, order(1, F.col("part_id"), F.col("msg_offset")).alias("rank"), F.lit("put").alias("op"), "value")
    best = mine.unionByName(theirs).groupBy(*CELL).agg(F.max(F.struct("rank", "op", "value")).alias("w"))
    return best.where("w.op = 'put'").select(*CELL, "w.rank.version", "w.value")


def cells_get(cells: DataFrame, families: DataFrame, keys: list[str], table: str = "user_profile") -> DataFrame:
    """Point lookup: the live cells of the given row keys (exact text)."""
    return current_cells(cells.where(F.col("row_key").isin(keys)), families, table)


def cells_scan(
    cells: DataFrame,
    families: DataFrame,
    start: str | None = None,
    stop: str | None = None,
    table: str = "user_profile",
) -> DataFrame:
    """Live cells with start <= row_key < stop (binary order), numbered by
    ``pos`` in (row_key, family, qualifier) order."""
    rng = cells
    if start is not None:
        rng = rng.where(F.col("row_key") >= start)
    if stop is not None:
        rng = rng.where(F.col("row_key") < stop)
    live = current_cells(rng, families, table)
    return global_positions(live, [F.asc(c) for c in CELL], "pos").select(
        "pos", *CELL, "version", "value"
    )


def cells_count_rows(cells: DataFrame, families: DataFrame, table: str = "user_profile") -> DataFrame:
    """Rows with at least one live cell."""
    return current_cells(cells, families, table).agg(F.count_distinct("row_key").alias("row_count"))


def cell_history(cells: DataFrame, families: DataFrame, table: str = "user_profile") -> DataFrame:
    """Every declared mutation with its rank in the cell's history, newest
    (version, mutation_id) first.

    The rank is the mutation's position in one distributed sort of all
    mutations minus the position of its cell's first mutation, so a cell
    with millions of versions is still ranked by many tasks.
    """
    muts = only_declared(cells, families, table)
    order = [F.asc(c) for c in CELL] + [F.desc("version"), F.desc("mutation_id")]
    ranked = global_positions(muts, order, "_g")
    first = ranked.groupBy(*CELL).agg(F.min("_g").alias("_g0"))
    return ranked.join(first, CELL).select(
        *CELL,
        (F.col("_g") - F.col("_g0") + 1).alias("version_rank"),
        "mutation_id",
        "version",
        "op",
        "value",
    )


def visible_puts(cells: DataFrame, families: DataFrame, table: str = "user_profile") -> DataFrame:
    """Puts not outranked by a delete of the same cell (deletes applied
    before any retention)."""
    muts = usable(cells, families, table)
    last_delete = (
        muts.where(F.col("op") == "delete").groupBy(*CELL).agg(F.max(_rank_key()).alias("_del"))
    )
    puts = muts.where(F.col("op") == "put")
    return (
        puts.join(last_delete, CELL, "left")
        .where(F.col("_del").isNull() | (_rank_key() > F.col("_del")))
        .drop("_del")
    )


def cells_keep_last(cells: DataFrame, families: DataFrame, table: str = "user_profile") -> DataFrame:
    """Keep, per cell, the family's ``max_versions`` newest visible puts.

    The rank filter is first cut at the largest limit of any family, a
    literal, so Spark keeps at most that many rows per cell in every task
    before the shuffle (a hot cell cannot flood one task).
    """
    fam = declared_families(families, table)
    top = fam.agg(F.max("max_versions")).first()[0] or 0
    vis = visible_puts(cells, families, table)
    w = Window.partitionBy(*CELL).orderBy(F.desc("version"), F.desc("mutation_id"))
    ranked = vis.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= top)
    return (
        ranked.join(fam.select("family", "max_versions"), "family")
        .where(F.col("_rn") <= F.col("max_versions"))
        .select(*CELL, "mutation_id", "version", "value")
    )


def cells_keep_recent(
    cells: DataFrame, families: DataFrame, as_of: datetime, table: str = "user_profile"
) -> DataFrame:
    """Keep visible puts younger than their family's time-to-live at
    ``as_of`` (version >= as_of - ttl); a null ttl keeps everything."""
    fam = declared_families(families, table).select("family", "ttl_seconds")
    as_of_us = F.unix_micros(F.lit(as_of))
    return (
        visible_puts(cells, families, table)
        .join(fam, "family")
        .where(
            F.col("ttl_seconds").isNull()
            | (F.col("version") >= as_of_us - F.col("ttl_seconds") * F.lit(1_000_000))
        )
        .select(*CELL, "mutation_id", "version", "value")
    )


def cells_index(
    cells: DataFrame, families: DataFrame, family: str, qualifier: str, table: str = "user_profile"
) -> DataFrame:
    """Secondary index (value, row_key) of one column's current values."""
    scoped = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return current_cells(scoped, families, table).select("value", "row_key")


def write_sorted(df: DataFrame, path: str, key: list[str], partitions: int) -> None:
    """Write ``df`` range-partitioned and sorted by ``key`` (pre-split,
    key-ordered files whose min/max statistics let scans skip files)."""
    (
        df.repartitionByRange(partitions, *key)
        .sortWithinPartitions(*key)
        .write.mode("errorifexists")
        .option("compression", "snappy")
        .parquet(path)
    )


def cells_to_rows(
    cells: DataFrame,
    families: DataFrame,
    as_of: datetime | None = None,
    table: str = "user_profile",
) -> DataFrame:
    """One row per row_key with a live cell and one ``map<qualifier, value>``
    column per declared family (null when the family has no live cell).

    Mutations older than the family's ttl at ``as_of`` are dropped first;
    then the newest (version, mutation_id) of each cell decides.
    """
    muts = usable(cells, families, table)
    if as_of is not None:
        fam = declared_families(families, table).select("family", "ttl_seconds")
        as_of_us = F.unix_micros(F.lit(as_of))
        muts = muts.join(fam, "family").where(
            F.col("ttl_seconds").isNull()
            | (F.col("version") >= as_of_us - F.col("ttl_seconds") * F.lit(1_000_000))
        ).drop("ttl_seconds")
    live = resolve(muts).where(F.col("op") == "put")
    by_family = live.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells")
    )
    rows = by_family.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "cells"))).alias("found")
    )
    return rows.select("row_key", *[F.col("found")[f].alias(f) for f in family_names(families, table)])


def put_mutations(rows: DataFrame, key: str, family: str, version: Column, columns: list[str]) -> DataFrame:
    """Turn wide rows into put mutations, one per non-null column value,
    under one family (values as text)."""
    stacked = rows.select(
        F.col(key).cast("string").alias("row_key"),
        version.alias("version"),
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value")) for c in columns]
            )
        ).alias("kv"),
    )
    return stacked.where(F.col("kv.value").isNotNull()).select(
        "row_key",
        F.lit(family).alias("family"),
        F.col("kv.qualifier").alias("qualifier"),
        "version",
        F.lit("put").alias("op"),
        F.col("kv.value").alias("value"),
    )


# ---- table management and writes -----------------------------------------------

MUTATION_SCHEMA = (
    "mutation_id bigint, row_key string, family string, qualifier string, "
    "version bigint, op string, value string"
)


def cells_create(spark, name: str, path: str, families: dict[str, tuple[int, int | None]]) -> None:
    """Create a cell table: mutations stored as Parquet partitioned by family
    (family pruning), with the declared families, their version limits and
    time-to-live recorded as table properties. At least one family."""
    if not families:
        raise ValueError("a cell table needs at least one family")
    props = ", ".join(
        f"'family.{f}' = '{mv},{'' if ttl is None else ttl}'" for f, (mv, ttl) in sorted(families.items())
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({MUTATION_SCHEMA}) USING parquet "
        f"PARTITIONED BY (family) LOCATION '{path}' TBLPROPERTIES ({props})"
    )


def table_families(spark, name: str) -> dict[str, tuple[int, int | None]]:
    """Declared families of a cell table, from its properties."""
    out = {}
    for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect():
        if r.key.startswith("family."):
            mv, ttl = r.value.split(",")
            out[r.key[len("family."):]] = (int(mv), int(ttl) if ttl else None)
    return out


def with_mutation_ids(mutations: DataFrame, after: int) -> DataFrame:
    """Give new mutations unique ids above ``after``, in (version, row_key,
    family, qualifier) order, so later writes win ties of equal versions."""
    numbered = global_positions(
        mutations, [F.asc(c) for c in ("version", "row_key", "family", "qualifier", "op", "value")], "_n"
    )
    return numbered.withColumn("mutation_id", F.col("_n") + F.lit(after)).drop("_n")


def cells_put(spark, name: str, mutations: DataFrame) -> DataFrame:
    """Append put or delete mutations to the cell table ``name``. Mutations
    to undeclared families are not written and are returned."""
    declared = list(table_families(spark, name))
    last = spark.table(name).agg(F.max("mutation_id")).first()[0] or 0
    ok = mutations.where(F.col("family").isin(declared))
    rejected = mutations.where(~F.col("family").isin(declared))
    cols = [c.split()[0] for c in MUTATION_SCHEMA.split(", ")]
    staged = with_mutation_ids(ok.drop("mutation_id") if "mutation_id" in ok.columns else ok, last)
    staged.select(*[c for c in cols if c != "family"], "family").write.insertInto(name)
    return rejected


def cells_upsert(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """A second put to a cell: both mutations stay; readers see the winner."""
    return cells.unionByName(updates)


def delete_markers(targets: DataFrame, version: Column) -> DataFrame:
    """Delete mutations for (row_key, family, qualifier) targets at ``version``:
    each hides the versions at or before it until a later put."""
    return targets.select(
        "row_key", "family", "qualifier", version.alias("version"),
        F.lit("delete").alias("op"), F.lit(None).cast("string").alias("value"),
    )


def cells_truncate(spark, name: str, empty_location: str) -> None:
    """Empty the table: re-create it at ``empty_location``, a new folder,
    with the same declared families, so readers see no mutations while the
    old files stay untouched (the table is external)."""
    families = table_families(spark, name)
    spark.sql(f"DROP TABLE {name}")
    cells_create(spark, name, empty_location, families)


def cells_drop(spark, name: str) -> None:
    """Drop the table from the catalog."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def cells_versions(cells: DataFrame, families: DataFrame, table: str) -> DataFrame:
    """Every cell's history, newest first, with its rank."""
    return cell_history(cells, families, table)


def compaction_plan(
    cells: DataFrame, families: DataFrame, as_of: datetime, table: str = "user_profile"
) -> DataFrame:
    """Per declared family: mutations, versions a compaction would keep
    (visible puts within the family's version limit and time-to-live at
    ``as_of``), versions it would remove, and cells left with a value."""
    fam = declared_families(families, table)
    top = fam.agg(F.max("max_versions")).first()[0] or 0
    muts = only_declared(cells, families, table)
    w = Window.partitionBy(*CELL).orderBy(F.desc("version"), F.desc("mutation_id"))
    as_of_us = F.unix_micros(F.lit(as_of))
    kept = (
        visible_puts(cells, families, table)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= top)
        .join(fam, "family")
        .where(
            (F.col("_rn") <= F.col("max_versions"))
            & (
                F.col("ttl_seconds").isNull()
                | (F.col("version") >= as_of_us - F.col("ttl_seconds") * F.lit(1_000_000))
            )
        )
    )
    kept_stats = kept.groupBy("family").agg(
        F.count(F.lit(1)).alias("kept"), F.count_distinct("row_key", "qualifier").alias("cells_left")
    )
    totals = muts.groupBy("family").agg(F.count(F.lit(1)).alias("mutations"))
    return (
        totals.join(kept_stats, "family", "left")
        .select(
            "family",
            "mutations",
            F.coalesce("kept", F.lit(0)).alias("kept"),
            (F.col("mutations") - F.coalesce("kept", F.lit(0))).alias("removed"),
            F.coalesce("cells_left", F.lit(0)).alias("cells_left"),
        )
    )
