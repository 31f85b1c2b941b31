"""Cleaning and typing of staged rows.

All cleaning is one ``select`` of built-in expressions. The only actions
are the small aggregates that decide a column's type from its data
(``decide_dates``) and size it (``storage_types``); they return a row or one per column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.functions.dates import parse_date
from stagewise.functions.text import clean_id, clean_status, null_if_empty

ID_MARKER = "ID"
ID_EXCLUDE = "PUID"
STATUS_MARKER = "STATUS"
DATE_MARKER = "DATE"


def header_name(raw: str) -> str:
    """A header as stored: stripped, upper-cased, each space made ``_``."""
    return str(raw).strip().upper().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with ``header_name``; reject names that collide."""
    names = [header_name(c) for c in df.columns]
    check_unique(names, df.columns)
    return df.toDF(*names)


def check_unique(names: list[str], raw: list[str] | None = None) -> None:
    seen: dict[str, str] = {}
    for i, n in enumerate(names):
        if n in seen:
            origin = raw[i] if raw else n
            raise ValueError(f"headers {seen[n]!r} and {origin!r} collide as {n!r}")
        seen[n] = raw[i] if raw else n


def is_id_column(name: str, marker: str = ID_MARKER, exclude: str = ID_EXCLUDE) -> bool:
    u = name.upper()
    return marker in u and exclude not in u


def is_status_column(name: str, marker: str = STATUS_MARKER) -> bool:
    return marker in name.upper() and not is_id_column(name)


def is_date_column(name: str, marker: str = DATE_MARKER) -> bool:
    return marker in name.upper()


def _blank(c: Column, na_values: tuple[str, ...]) -> Column:
    if len(na_values) <= 1:
        return null_if_empty(c)
    return F.when(c.isin(*na_values), None).otherwise(c)


def clean_columns(
    df: DataFrame,
    na_values: tuple[str, ...] = ("",),
    to_text: bool = False,
    id_columns: list[str] | None = None,
    status_columns: list[str] | None = None,
) -> DataFrame:
    """Blank, identifier and status cleaning in a single projection.

    * every string value in ``na_values`` (at least the empty string) becomes NULL;
      with ``to_text`` every column is first cast to text;
    * identifier columns (name contains ``ID`` but not ``PUID``) are stripped of
      Unicode white space and upper-cased, empty giving NULL;
    * status columns (name contains ``STATUS``, not claimed as identifiers) are
      stripped, upper-cased when a known status word, title-cased otherwise.

    Other columns keep their spaces and case; non-string columns keep their type
    unless ``to_text`` is set.
    """
    ids = set(id_columns if id_columns is not None else [c for c in df.columns if is_id_column(c)])
    stats = set(
        status_columns if status_columns is not None else [c for c in df.columns if is_status_column(c)]
    ) - ids
    types = dict(df.dtypes)
    out = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if to_text and types[name] != "string":
            c = c.cast("string")
        elif types[name] != "string":
            out.append(c.alias(name))
            continue
        c = _blank(c, na_values)
        if name in ids:
            c = clean_id(c)
        elif name in stats:
            c = clean_status(c)
        out.append(c.alias(name))
    return df.select(*out)


def to_text(df: DataFrame, na_values: tuple[str, ...] = ("",)) -> DataFrame:
    """Every column as text, with each value in ``na_values`` (at least the empty string) NULL."""
    return clean_columns(df, na_values=na_values, to_text=True, id_columns=[], status_columns=[])


def dedup_rows(df: DataFrame) -> DataFrame:
    """Rows equal in all columns (NULLs equal) kept once.

    Planned as a grouping on all columns with a map-side partial
    aggregate, so even a value repeated in a third of all rows collapses
    before the shuffle.
    """
    return df.dropDuplicates()


@dataclass(frozen=True)
class DateDecision:
    """Outcome of trying to type one date column."""

    column: str
    non_null: int
    failed: int
    example_failure: str | None

    @property
    def converted(self) -> bool:
        return self.failed == 0


def date_columns(df: DataFrame, marker: str = DATE_MARKER) -> list[str]:
    return [c for c, t in df.dtypes if is_date_column(c, marker) and t == "string"]


def decide_dates(df: DataFrame, columns: list[str] | None = None) -> list[DateDecision]:
    """Decide, all or nothing per column, whether text dates convert.

    One scan of only the date columns (column pruning keeps it narrow). Equal
    texts are counted first, so each is parsed once; one row per column
    returns to the driver.
    """
    columns = date_columns(df) if columns is None else columns
    if not columns:
        return []
    texts = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("text")) for c in columns])
    counts = df.select(F.inline(texts)).where("text IS NOT NULL").groupBy("column", "text").agg(F.count(F.lit(1)).alias("n"))
    bad = parse_date("text").isNull()
    totals = counts.groupBy("column").agg(
        F.sum("n").alias("non_null"), F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("failed"), F.min(F.when(bad, F.col("text"))).alias("example")
    )
    found = {r["column"]: r for r in totals.collect()}
    return [DateDecision(c, found[c].non_null, found[c].failed, found[c].example) if c in found else DateDecision(c, 0, 0, None) for c in columns]


def apply_date_decisions(df: DataFrame, decisions: list[DateDecision]) -> DataFrame:
    """Type each converted date column as ``timestamp_ntz``; leave the rest as text."""
    convert = {d.column for d in decisions if d.converted}
    if not convert:
        return df
    return df.select(
        *[(parse_date(F.col(f"`{c}`")).alias(c) if c in convert else F.col(f"`{c}`")) for c in df.columns]
    )


def coerce_dates(df: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, list[DateDecision]]:
    """Decide and apply date typing; returns the typed frame and the decisions."""
    decisions = decide_dates(df, columns)
    return apply_date_decisions(df, decisions), decisions


def date_decisions_frame(spark, decisions: list[DateDecision]) -> DataFrame:
    """The decisions as a small DataFrame (one row per date column)."""
    schema = "column_name string, non_null bigint, failed bigint, converted boolean, example_failure string"
    rows = [(d.column, d.non_null, d.failed, d.converted, d.example_failure) for d in decisions]
    return spark.createDataFrame(rows, schema)


def storage_types(
    df: DataFrame,
    decisions: list[DateDecision] | None = None,
    long_marker: str = "DESCRIPTION",
    clob_marker: str | None = None,
    skip_non_text: bool = True,
) -> DataFrame:
    """A storage type and width for each column, first matching rule wins.

    Typed date column: ``DATE``; date column left as text: no type; name
    containing ``clob_marker``: ``CLOB``; all NULL: ``VARCHAR`` 555 when the
    name contains ``long_marker``, else 55; otherwise ``VARCHAR`` of the
    longest value plus 5. Widths come from one aggregate of ``max(length)``.
    """
    decided = {d.column: d for d in (decisions or [])}
    types = dict(df.dtypes)
    cols = [
        c
        for c in df.columns
        if c in decided or is_date_column(c) or types[c] == "string" or not skip_non_text
    ]
    measured = [c for c in cols if types[c] == "string" and not (c in decided or is_date_column(c))]
    widths = df.agg(*[F.max(F.length(F.col(f"`{c}`"))).alias(c) for c in measured]).first() if measured else {}
    rows = []
    for c in cols:
        if c in decided or is_date_column(c):
            typed = types[c].startswith("timestamp") or types[c] == "date" or (c in decided and decided[c].converted)
            rows.append((c, "DATE" if typed else None, None))
        elif clob_marker and clob_marker in c.upper():
            rows.append((c, "CLOB", None))
        elif widths[c] is None:
            rows.append((c, "VARCHAR", 555 if long_marker in c.upper() else 55))
        else:
            rows.append((c, "VARCHAR", int(widths[c]) + 5))
    return df.sparkSession.createDataFrame(rows, "column_name string, storage_type string, width int")


def map_source_types(df: DataFrame, numbers: str = "exact") -> DataFrame:
    """Cast extracted columns to storage types.

    Dates become ``timestamp_ntz``; with ``numbers="float"`` every numeric
    column becomes ``double`` (the lossy mapping some targets need), otherwise
    numeric columns keep their exact type. Text stays text.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DateType, T.TimestampType)):
            c = c.cast(T.TimestampNTZType())
        elif numbers == "float" and isinstance(f.dataType, T.NumericType):
            c = c.cast("double")
        out.append(c.alias(f.name))
    return df.select(*out)
