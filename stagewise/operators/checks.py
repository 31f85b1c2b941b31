"""Profiling and validation checks over any staged table.

Each check is a DataFrame-to-DataFrame function with the column names and
limits as arguments. Checks that test several columns unpivot them with one
``inline`` of an array of structs, so the table is scanned once; grouped
checks aggregate map-side before their single shuffle, so a value held by a
large share of rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.dates import decade_label, parse_date
from stagewise.functions.text import (
    CONTROL,
    NON_ASCII,
    SUFFIX,
    ascii_escape,
    col_of,
    first_match,
    repair_control,
)

def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _rows_of(structs: list[Column]) -> Column:
    """``inline`` over the non-NULL structs of a row: one output row per hit."""
    return F.inline(F.filter(F.array(*structs), lambda s: s.isNotNull()))


def row_count(df: DataFrame, alias: str = "cnt") -> DataFrame:
    """Number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def distinct_count(df: DataFrame, column: str, alias: str = "cnt") -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(_c(column)).alias(alias))


def sample_rows(df: DataFrame, n: int = 200, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Up to ``n`` rows; an ordering makes the choice repeatable."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def sample_distinct_rows(
    df: DataFrame, n: int = 200, finish=None, first_take: int | None = None
) -> DataFrame:
    """Over a table that still holds exact repeats: up to ``n`` distinct rows.

    Takes a bounded head of ``df`` (checkpointed, so it is the same rows when
    counted and when returned), removes repeats within it, and takes more only
    when repeats leave fewer than ``n`` rows. The result equals sampling the
    deduplicated table, without deduplicating the whole table first.
    ``finish`` is applied to the chosen rows (for example, column typing).
    """
    from stagewise.workspace import cut_lineage

    take = first_take or 4 * n
    while True:
        head = cut_lineage(df.limit(take))
        distinct = head.dropDuplicates()
        rows, kept = head.count(), distinct.count()
        if kept >= n or rows < take:
            out = finish(distinct) if finish else distinct
            return out.limit(n)
        take *= 4


def duplicate_keys(
    df: DataFrame, keys: Sequence[str | Column], ignore_case: bool = True, count_alias: str = "cnt"
) -> DataFrame:
    """Every row whose key occurs more than once, with the group size.

    NULL key parts group together. Group sizes come from a map-side partially
    aggregated ``groupBy``; only keys that repeat are joined back (NULL-safe),
    so no window has to hold a hot key's rows in one task. Keys are worked out
    on both sides of the join's shuffle, which carries no column but those of ``df``.
    """
    exprs = []
    for k in keys:
        e = col_of(k) if not isinstance(k, str) else _c(k)
        exprs.append(F.upper(e) if ignore_case and isinstance(k, str) else e)
    repeated = df.groupBy(*[e.alias(f"__k{i}") for i, e in enumerate(exprs)]).agg(F.count(F.lit(1)).alias(count_alias))
    same = [e.eqNullSafe(F.col(f"__k{i}")) for i, e in enumerate(exprs)]
    return df.join(repeated.where(F.col(count_alias) > 1), same, "inner").select(*[_c(c) for c in df.columns], count_alias)


def null_rows(df: DataFrame, column: str, keys: Sequence[str], aliases: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``column`` is NULL, projected to ``keys`` and the column."""
    cols = [*keys, column]
    names = aliases or [c.lower() for c in cols]
    return df.where(_c(column).isNull()).select(*[_c(c).alias(a) for c, a in zip(cols, names, strict=True)])


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULLs per column, zeros included: ``(column_name, null_count)``."""
    columns = list(columns or df.columns)
    agg = df.agg(*[F.count_if(_c(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return agg.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(columns)])
        )
    )


def value_counts(df: DataFrame, column: str | Column, value_alias: str, count_alias: str = "cnt") -> DataFrame:
    """Rows per value, the NULL group included."""
    c = _c(column) if isinstance(column, str) else column
    return df.groupBy(c.alias(value_alias)).agg(F.count(F.lit(1)).alias(count_alias))


def multi_value_counts(
    df: DataFrame, columns: Sequence[str], value_alias: str = "value", count_alias: str = "count"
) -> DataFrame:
    """Over several columns in one scan: ``(column_name, value, count)``."""
    unpivoted = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias(value_alias)) for c in columns]))
    )
    return unpivoted.groupBy("column_name", value_alias).agg(F.count(F.lit(1)).alias(count_alias))


def pattern_counts(
    df: DataFrame, column: str, value_alias: str = "suffix", missing: str = "None", pattern: str = SUFFIX
) -> DataFrame:
    """Rows per part of ``column`` that ``pattern`` finds first, ``missing`` for none.

    The default pattern is an identifier's suffix, from the first colon on.
    """
    return value_counts(df, first_match(_c(column), pattern, missing), value_alias)


def decade_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per decade of each date column: ``(column_name, decade, count)``.

    Text columns are parsed with the staging date formats; a NULL or
    unparseable date falls in ``0s``. Equal texts are counted first, so each
    is parsed once.
    """
    types = dict(df.dtypes)
    none = F.lit(None).cast("string")
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            (_c(c) if types[c] == "string" else none).alias("text"),
            (none if types[c] == "string" else decade_label(_c(c))).alias("decade"),
        )
        for c in columns
    ]
    counts = df.select(F.inline(F.array(*structs))).groupBy("column_name", "text", "decade").agg(F.count(F.lit(1)).alias("n"))
    decade = F.coalesce("decade", decade_label(parse_date("text")))
    return counts.groupBy("column_name", decade.alias("decade")).agg(F.sum("n").alias("count"))


def length_violations(df: DataFrame, checks: Sequence[tuple[str, str, int]], key: str) -> DataFrame:
    """Values longer than a limit: ``(check_name, tc_id, value, length)``.

    ``checks`` holds ``(label, column, limit)``; lengths count code points.
    """
    structs = [
        F.when(
            F.length(_c(col)) > limit,
            F.struct(
                F.lit(label).alias("check_name"),
                _c(key).alias("tc_id"),
                _c(col).alias("value"),
                F.length(_c(col)).alias("length"),
            ),
        )
        for label, col, limit in checks
    ]
    # Spark moves this filter below the repeat removal, so only violating rows are shuffled.
    hit = reduce(or_, [F.length(_c(col)) > limit for _, col, limit in checks])
    return df.where(hit).select(_rows_of(structs))


def like_violations(df: DataFrame, column: str, pattern: str, negate: bool = False, alias: str | None = None) -> DataFrame:
    """Distinct values that match (or with ``negate``, fail) a LIKE pattern."""
    test = _c(column).like(pattern)
    return df.where(~test if negate else test).select(_c(column).alias(alias or column.lower())).distinct()


def regex_violations(df: DataFrame, checks: Sequence[tuple[str, str, str]], key: str) -> DataFrame:
    """Rows failing a pattern check: ``(check_name, tc_id, value)``.

    ``checks`` holds ``(label, column, java_regex)``.
    """
    structs = [
        F.when(
            _c(col).rlike(pattern),
            F.struct(F.lit(label).alias("check_name"), _c(key).alias("tc_id"), _c(col).alias("value")),
        )
        for label, col, pattern in checks
    ]
    hit = reduce(or_, [_c(col).rlike(pattern) for _, col, pattern in checks])
    return df.where(hit).select(_rows_of(structs))


def non_ascii(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Values with non-ASCII characters or backslashes and their escaped form."""
    structs = [
        F.when(
            _c(col).rlike(NON_ASCII),
            F.struct(
                F.lit(col).alias("column_name"),
                _c(key).alias("tc_id"),
                _c(col).alias("value"),
                ascii_escape(_c(col)).alias("escaped"),
            ),
        )
        for col in columns
    ]
    hit = reduce(or_, [_c(col).rlike(NON_ASCII) for col in columns])
    return df.where(hit).select(_rows_of(structs))


def control_chars(df: DataFrame, columns: Sequence[str], repair: str, key: str) -> DataFrame:
    """Rows with a control character in any listed column, and ``repair`` repaired."""
    hit = None
    for col in columns:
        t = _c(col).rlike(CONTROL)
        hit = t if hit is None else (hit | t)
    low = repair.lower()
    return df.where(hit).select(
        _c(key).alias("tc_id"), _c(repair).alias(low), repair_control(_c(repair)).alias(f"{low}_repaired")
    )


def multi_valued(
    df: DataFrame, key: str, value: str, key_alias: str, count_alias: str, list_alias: str, sep: str = ", "
) -> DataFrame:
    """Keys with several distinct values, with a sorted list keeping repeats.

    Rows are first reduced to ``(key, value, occurrences)`` map-side, so the
    per-key list is built from distinct values and expanded by count; a key
    held by a large share of rows never ships its raw rows to one task.
    """
    pairs = (
        df.where(_c(value).isNotNull())
        .groupBy(_c(key).alias("k"), _c(value).alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = (
        pairs.groupBy("k")
        .agg(F.count(F.lit(1)).alias(count_alias), F.sort_array(F.collect_list(F.struct("v", "n"))).alias("vals"))
        .where(F.col(count_alias) > 1)
    )
    listed = F.array_join(F.flatten(F.transform("vals", lambda x: F.array_repeat(x["v"], x["n"].cast("int")))), sep)
    return grouped.select(F.col("k").alias(key_alias), F.col(count_alias), listed.alias(list_alias))


def tied_versions(
    df: DataFrame, key: str, at: str, version: str, aliases: tuple[str, str, str, str], sep: str = ", "
) -> DataFrame:
    """``(key, at)`` pairs shared by several distinct versions, listed without repeats."""
    k, a, cnt, lst = aliases
    grouped = (
        df.where(_c(version).isNotNull())
        .groupBy(_c(key).alias(k), _c(at).alias(a))
        .agg(F.array_sort(F.collect_set(_c(version))).alias("vs"))
        .where(F.size("vs") > 1)
    )
    return grouped.select(k, a, F.size("vs").cast("bigint").alias(cnt), F.array_join("vs", sep).alias(lst))


def dependency_violations(
    df: DataFrame, determinant: str, dependent: str, alias: str, count_alias: str = "cnt", skip_null: bool = False
) -> DataFrame:
    """Upper-cased determinants with more than one distinct dependent."""
    src = df.where(_c(determinant).isNotNull()) if skip_null else df
    return (
        src.groupBy(F.upper(_c(determinant)).alias(alias))
        .agg(F.count_distinct(_c(dependent)).alias(count_alias))
        .where(F.col(count_alias) > 1)
    )


def build_domain(
    values: DataFrame,
    symbols: DataFrame,
    list_name: str = "units",
    marker: str = "ERP",
) -> DataFrame:
    """Allowed ``(code, symbol)`` pairs of a value list.

    Rows of the named list whose description contains ``marker`` are keyed by
    the description's text before its first comma, upper-cased (no comma, or
    nothing before it, gives no key), and matched with unit symbols ignoring
    case. Both inputs are short reference lists.
    """
    desc = F.col("description")
    head = desc.substr(F.lit(1), F.instr(desc, ",") - 1)
    keyed = values.where((F.col("list_name") == list_name) & desc.contains(marker)).select(
        "code", F.upper(F.nullif(head, F.lit(""))).alias("key")
    )
    sym = symbols.select(F.upper("symbol").alias("key"), "symbol")
    return keyed.join(sym, "key").select("code", "symbol")


def invalid_values(
    df: DataFrame, column: str, allowed: DataFrame, allowed_column: str, key: str, value_alias: str, count_alias: str = "cnt"
) -> DataFrame:
    """Values outside a domain, each with its count of distinct keys.

    Aggregated to one row per value before the anti join, which then only
    sees the distinct values. NULL never matches, so it is always invalid.
    """
    counts = df.groupBy(_c(column).alias(value_alias)).agg(F.count_distinct(_c(key)).alias(count_alias))
    dom = allowed.select(F.col(allowed_column).alias("__allowed")).distinct()
    return counts.join(dom, counts[value_alias] == dom["__allowed"], "left_anti")


def enriched_counts(
    df: DataFrame,
    column: str,
    dim: DataFrame,
    dim_key: str,
    attributes: Sequence[str],
    value_alias: str,
    count_alias: str = "cnt",
) -> DataFrame:
    """Rows per value with a dimension's attributes (matched ignoring case).

    Counts are taken after the join, so a dimension key listed twice counts
    its rows twice; unmatched values (NULL included) stay with NULL
    attributes. The staged side is aggregated before the join, so the join
    and the per-value total only see one row per distinct value.
    """
    counts = df.groupBy(_c(column).alias(value_alias)).agg(F.count(F.lit(1)).alias("__n"))
    d = dim.select(F.upper(F.col(dim_key)).alias("__dk"), *attributes)
    joined = counts.join(d, F.upper(counts[value_alias]) == d["__dk"], "left")
    total = F.sum("__n").over(Window.partitionBy(value_alias))
    return joined.select(*attributes, value_alias, total.alias(count_alias)).distinct()
