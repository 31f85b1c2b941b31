"""Running one extract against several sources and combining the results.

A source is anything that can answer the extract: a slice of a table, a
catalog namespace, or a JDBC database. Each source's result is written to
its own staging folder, so a failure shows up while that source runs and
leaves nothing half-combined; sources run concurrently. The combined extract
is the union by name of the sources that answered.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.operators.combine import union_by_name
from stagewise.sinks.tables import observe_rows, observed_rows

log = logging.getLogger(__name__)

Reader = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class Source:
    """A named source; ``read(spark, query)`` returns the query's result there."""

    name: str
    read: Reader


def view_source(name: str, df: DataFrame, view: str = "source") -> Source:
    """A source backed by a DataFrame; the query sees it as the temporary view ``view``."""

    def read(spark: SparkSession, query: str) -> DataFrame:
        return spark.sql(query, args={}, **{view: df})

    return Source(name, read)


def table_slices(df: DataFrame, column: str, names: Iterable[str] | None = None) -> dict[str, Source]:
    """One source per value of ``column`` (e.g. one per site of a replicated table)."""
    values = list(names) if names is not None else [r[0] for r in df.select(column).distinct().orderBy(column).collect()]
    return {v: view_source(v, df.where(F.col(column) == v)) for v in values}


def jdbc_source(name: str, url: str, properties: dict | None = None) -> Source:
    """A database source: the extract query runs in the database over JDBC."""

    def read(spark: SparkSession, query: str) -> DataFrame:
        return spark.read.format("jdbc").options(url=url, query=query, **(properties or {})).load()

    return Source(name, read)


def read_query(spark: SparkSession, source: Source, query: str) -> DataFrame:
    """One query's result at one source, with its own column names and types."""
    return source.read(spark, query)


def site_table(spark: SparkSession, sites: dict[str, str], site: str, name: str) -> DataFrame:
    """A master table as held at ``site``.

    ``sites`` maps a site code to where its tables live: a catalog namespace
    (``"ns"`` gives ``ns.<name>``) or a folder (``"/path"`` or a URI gives
    ``<folder>/<name>.parquet``). The result joins like any other DataFrame,
    so one check can combine staged, warehouse and site data.
    """
    where = sites[site]
    if "/" in where or ":" in where:
        return spark.read.parquet(f"{where.rstrip('/')}/{name}.parquet")
    return spark.table(f"{where}.{name}")


@dataclass
class ExtractReport:
    rows: dict[str, int] = field(default_factory=dict)
    skipped: dict[str, str] = field(default_factory=dict)
    failed: dict[str, str] = field(default_factory=dict)
    failed_over: dict[str, str] = field(default_factory=dict)


def is_read_only_error(error: Exception) -> bool:
    return "read-only" in str(error).lower()


def extract_sources(
    spark: SparkSession,
    query: str,
    sources: dict[str, Source],
    staging_dir: str,
    wanted: str | Iterable[str] = "all",
    exclude: Iterable[str] = (),
    source_column: str | None = "source",
    failover: dict[str, str] | None = None,
    is_failover_error: Callable[[Exception], bool] = is_read_only_error,
    parallelism: int = 4,
) -> tuple[DataFrame, ExtractReport]:
    """The same query on each source, unioned by name, repeats kept.

    ``wanted`` is ``"all"`` (every source but ``exclude``), one name or a
    list. Unknown names are reported and skipped; a failing source is
    reported and left out. When a source in ``failover`` fails with an error
    that ``is_failover_error`` accepts, its fallback runs instead. If no
    source answers, the extract fails. ``source_column`` names the column
    recording where each row came from (``None``: no such column).
    """
    if isinstance(wanted, str) and wanted.lower() != "all":
        wanted = [wanted]
    names = [n for n in sources if n not in set(exclude)] if isinstance(wanted, str) else list(wanted)
    report = ExtractReport()
    for n in names:
        if n not in sources:
            report.skipped[n] = "unknown source"
    todo = [n for n in dict.fromkeys(names) if n in sources]

    def run(name: str) -> tuple[str, str | None, Exception | None]:
        path = f"{staging_dir.rstrip('/')}/{name}"
        try:
            df = sources[name].read(spark, query)
            if source_column:
                df = df.withColumn(source_column, F.lit(name))
            df, obs = observe_rows(df, name)
            df.write.mode("overwrite").parquet(path)
            report.rows[name] = observed_rows(obs) or 0
            return name, path, None
        except Exception as e:  # recorded per source; the others go on
            return name, None, e

    done: list[str] = []
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, todo))
        retry = []
        for name, path, err in results:
            if err is None:
                done.append(path)
            elif failover and name in failover and is_failover_error(err):
                report.failed_over[name] = failover[name]
                if failover[name] in sources:
                    retry.append(failover[name])
                else:
                    report.failed[name] = f"unknown fallback {failover[name]}; {type(err).__name__}: {err}"
            else:
                report.failed[name] = f"{type(err).__name__}: {err}"
        for name, path, err in pool.map(run, [r for r in dict.fromkeys(retry) if r not in report.rows]):
            if err is None:
                done.append(path)
            else:
                report.failed[name] = f"{type(err).__name__}: {err}"
    for name, why in {**report.skipped, **report.failed}.items():
        log.warning("source %s left out: %s", name, why)
    log.info("rows per source: %s", report.rows)
    if not done:
        raise RuntimeError(f"no source answered: {report}")
    return union_by_name([spark.read.parquet(p) for p in done]), report
