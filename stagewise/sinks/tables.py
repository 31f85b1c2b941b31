"""Writing staged tables."""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagewise.sinks.files import make_folder
from stagewise.workspace import fresh_path, shared_path

# Codec of Parquet output that is kept: files are about a third smaller than with Spark's default.
PARQUET_CODEC = "zstd"

# Rows per round trip when a table goes to a database over JDBC.
JDBC_BATCH_ROWS = 20000


def observe_rows(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled by whatever action runs ``df``."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(obs: Observation | None) -> int | None:
    if obs is None:
        return None
    return int(obs.get.get("rows", 0))


def table_name(text: str) -> str:
    """A safe catalog name: lower case, other characters than letters, digits and ``_`` made ``_``."""
    return re.sub(r"[^a-z0-9_]", "_", text.strip().lower())


def write_table(
    df: DataFrame,
    target: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    path: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
    column_types: str | None = None,
) -> str:
    """Replace (or append to) a table; returns the stored, lower-cased name.

    Without ``jdbc_url`` the table is registered in the session catalog as an
    external table. Replacing writes the new rows to a new folder (``path``,
    by default a fresh folder below the shared root) and then points the
    table at it: the version being read is never overwritten, and if the
    write fails the table still shows the previous rows. With unchanged
    columns that is one catalog step, so readers always find the table; with
    other columns the entry is dropped and created anew. Appending adds
    files to the table's folder. With ``jdbc_url`` rows go to a database in
    batches of ``JDBC_BATCH_ROWS``, with ``column_types`` as the created
    columns' DDL.
    """
    if jdbc_url:
        name = target.lower()
        props = dict(jdbc_properties or {})
        props.setdefault("batchsize", str(JDBC_BATCH_ROWS))
        writer = df.write.mode(mode)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(jdbc_url, name, properties=props)
        return name
    name = table_name(target)
    spark = df.sparkSession
    if mode == "append":
        location = path or shared_path(spark, "tables", name)
        df.write.mode("append").format(fmt).option("path", location).saveAsTable(name)
        return name
    _refuse_managed(spark, name)
    location = path or fresh_path(spark, "tables", name)
    writer = df.write.mode("errorifexists").format(fmt)
    (writer.option("compression", PARQUET_CODEC) if fmt == "parquet" else writer).save(location)
    _point_table(spark, name, location, df.schema, fmt)
    return name


def _refuse_managed(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; replacing it would delete its data")


def _point_table(spark: SparkSession, name: str, location: str, schema: StructType, fmt: str) -> None:
    """Make the catalog table ``name`` show the files at ``location``."""
    if spark.catalog.tableExists(name):
        details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        declared = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        if [(n, details.get(n)) for n, _ in declared] == declared == spark.table(name).dtypes and details.get("Provider", "").lower() == fmt.lower():
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=location, source=fmt, schema=schema)


def write_sized_table(df: DataFrame, target: str, widths: dict[str, int]) -> str:
    """Replace a table, with the text columns in ``widths`` declared as ``varchar`` of that width.

    Rows are inserted into a new table, which then takes the place of the old one. Spark checks
    each value against its declared width: one that is too long fails the write, and the old
    table stays. Returns the stored, lower-cased name.
    """
    name, spark = table_name(target), df.sparkSession
    _refuse_managed(spark, name)
    new = f"{name}_{uuid.uuid4().hex}"
    types = {f.name: f"varchar({widths[f.name]})" if f.name in widths else f.dataType.simpleString() for f in df.schema.fields}
    columns = ", ".join(f"`{c}` {t}" for c, t in types.items())
    spark.sql(f"CREATE TABLE {new} ({columns}) USING parquet LOCATION '{fresh_path(spark, 'tables', name)}'")
    try:
        df.write.insertInto(new)
    except Exception:
        spark.sql(f"DROP TABLE {new}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    return name


def write_routed(df: DataFrame, route: Column, targets: dict[str, tuple[str, list[str]]]) -> dict[str, int]:
    """Replace several tables in one pass over ``df``: each row goes to the table of its ``route``.

    ``targets`` gives, per value of ``route``, the table and its columns. A row with another value
    fails the write. All tables are written before any is replaced. Returns the rows per route.
    """
    spark = df.sparkSession
    names = {value: table_name(target) for value, (target, _) in targets.items()}
    for name in names.values():
        _refuse_managed(spark, name)
    location = fresh_path(spark, "tables", "_and_".join(names.values()))
    unknown = F.raise_error(F.concat(F.lit("no table for route "), F.coalesce(route, F.lit("NULL"))))
    obs = Observation("routes")
    routed = df.withColumn("route", F.when(route.isin(*targets), route).otherwise(unknown))
    counts = [F.count_if(F.col("route") == value).alias(value) for value in targets]
    routed.observe(obs, *counts).write.partitionBy("route").parquet(location)
    for value, (_, columns) in targets.items():
        folder = f"{location}/route={value}"
        make_folder(spark, folder)  # a route without rows has none
        _point_table(spark, names[value], folder, df.select(*columns).schema, "parquet")
    return {value: int(obs.get.get(value) or 0) for value in targets}


def save_new_version(df: DataFrame, base: str) -> str:
    """Save ``df`` as a new version ``<base>_v<time>_<id>`` of a table, never in place.

    The table being read is left untouched; if the write fails no new version
    appears and the previous one stays current. Returns the new table name.
    """
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    name = table_name(f"{base}_v{stamp}_{uuid.uuid4().hex[:8]}")
    location = shared_path(df.sparkSession, "tables", name)
    df.write.mode("errorifexists").format("parquet").options(path=location, compression=PARQUET_CODEC).saveAsTable(name)
    return name
