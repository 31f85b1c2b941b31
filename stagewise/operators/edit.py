"""Querying and editing a staged table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stagewise.sinks.tables import save_new_version

log = logging.getLogger(__name__)


def _expr(e: str | Column) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def select_rows(df: DataFrame, columns: Sequence[str | Column], where: str | Column | None = None) -> DataFrame:
    """Project SQL expressions (or ``*``) of the rows matching ``where``."""
    src = df.where(_expr(where)) if where is not None else df
    return src.select(*[_expr(c) if isinstance(c, str) and c != "*" and not c.isidentifier() else c for c in columns])


def distinct_counts(
    df: DataFrame, columns: Sequence[str], count_alias: str = "cnt", where: str | Column | None = None
) -> DataFrame:
    """Distinct combinations of ``columns``, among the rows matching ``where``, with how often each occurs."""
    src = df.where(_expr(where)) if where is not None else df
    return src.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_alias))


@dataclass
class UpdateResult:
    frame: DataFrame
    observation: Observation
    table: str | None = None

    @property
    def matched(self) -> int:
        """Rows the predicate matched; available once ``frame`` has been computed."""
        return int(self.observation.get.get("matched", 0))


def update_rows(df: DataFrame, assignments: dict[str, str | Column], where: str | Column) -> UpdateResult:
    """Set columns on the rows where ``where`` is true.

    Every right-hand side sees the old row; a NULL predicate leaves the row
    unchanged. The number of matched rows is observed while the result is
    computed, so counting costs no extra pass.
    """
    hit = F.coalesce(_expr(where), F.lit(False))
    cols = [
        (F.when(hit, _expr(assignments[c])).otherwise(F.col(f"`{c}`")).alias(c) if c in assignments else F.col(f"`{c}`"))
        for c in df.columns
    ]
    obs = Observation("update")
    out = df.select(*cols, hit.alias("__hit")).observe(obs, F.count_if(F.col("__hit")).alias("matched")).drop("__hit")
    return UpdateResult(out, obs)


def save_update(result: UpdateResult, base_table: str) -> UpdateResult:
    """Keep an update as a new version of a table; the version being read stays.

    The matched-row count is known once the write has run and is logged.
    """
    name = save_new_version(result.frame, base_table)
    spark = result.frame.sparkSession
    saved = UpdateResult(spark.table(name), result.observation, name)
    log.info("update of %s matched %d rows; saved as %s", base_table, saved.matched, name)
    return saved


def preview_update(
    df: DataFrame, assignments: dict[str, str | Column], where: str | Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Old and new values of the rows an update would change; writes nothing.

    The predicate is evaluated on the old rows.
    """
    olds = [F.col(f"`{c}`").alias(f"{c}_OLD") for c in assignments]
    news = [_expr(e).alias(f"{c}_NEW") for c, e in assignments.items()]
    return df.where(F.coalesce(_expr(where), F.lit(False))).select(*[F.col(f"`{k}`") for k in keep], *olds, *news)


def describe_table(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name, simple type name, nullability."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields, start=1)]
    return df.sparkSession.createDataFrame(rows, "col_position int, column_name string, data_type string, nullable boolean")


def describe_values(spark: SparkSession, table: str) -> DataFrame:
    """Per column of a catalog table, its type as declared and its values: ``(col_position, column_name, data_type, value_count)``."""
    declared = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE {table}").collect()}
    rows = spark.table(table)
    counts = rows.agg(*[F.count(f"`{c}`").alias(c) for c in rows.columns]).first()
    found = [(i, c.upper(), declared[c].lower(), counts[c]) for i, c in enumerate(rows.columns, start=1)]
    return spark.createDataFrame(found, "col_position int, column_name string, data_type string, value_count bigint")
