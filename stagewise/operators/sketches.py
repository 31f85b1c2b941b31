"""Profiles of text columns, exact and approximate.

The approximate ones use Spark's mergeable sketches (HyperLogLog++,
frequent-items and quantile summaries): each task builds a small sketch of
its rows and only sketches are shuffled, so their cost does not grow with
the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.text import PROFILE_NA_WORDS, strip


def _unpivot(df: DataFrame, columns: Sequence[str], value: str = "v") -> DataFrame:
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias(value)) for c in columns]))
    )


def text_profile(df: DataFrame, columns: Sequence[str] | None = None, na_words: Sequence[str] = PROFILE_NA_WORDS) -> DataFrame:
    """Per text column: rows, NULLs, empty strings, blanks, NA words, distinct values, longest value.

    The table is unpivoted to ``(column, value)`` and aggregated map-side to
    distinct pairs with counts, then per column - one scan and one shuffle of
    distinct values only.
    """
    columns = list(columns or [c for c, t in df.dtypes if t == "string"])
    pairs = _unpivot(df, columns).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    v, n = F.col("v"), F.col("n")
    return pairs.groupBy("column_name").agg(
        F.sum(n).alias("row_count"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(v == "", n)), F.lit(0)).alias("empties"),
        F.coalesce(F.sum(F.when((v != "") & (strip(v) == ""), n)), F.lit(0)).alias("blanks"),
        F.coalesce(F.sum(F.when(v.isin(*na_words), n)), F.lit(0)).alias("na_words"),
        F.count(v).alias("distinct_values"),
        F.max(F.length(v)).alias("max_length"),
    )


def approx_distinct(df: DataFrame, column: str, alias: str = "distinct_items", rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-NULL values (HyperLogLog++, ``rsd`` relative error)."""
    return df.agg(F.approx_count_distinct(F.col(f"`{column}`"), rsd).cast("double").alias(alias))


def frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    support: float = 0.01,
    floor: float = 0.005,
    max_items_tracked: int = 10000,
) -> DataFrame:
    """Values held by at least ``support`` of the rows, with estimated counts.

    Each column gets a frequent-items sketch (``approx_top_k``) tracking
    ``max_items_tracked`` items, whose count error is far below the gap
    between ``floor`` and ``support``; values whose estimate reaches the
    midpoint of the two are reported. NULLs are ignored. One scan.
    """
    k = int(1 / floor) + 1
    aggs = [F.expr(f"approx_top_k(`{c}`, {k}, {max_items_tracked})").alias(f"t{i}") for i, c in enumerate(columns)]
    sketch = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    tops = sketch.select(
        "__rows",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"t{i}").alias("top")) for i, c in enumerate(columns)])
        ),
    )
    items = tops.select("__rows", "column_name", F.explode("top").alias("it"))
    threshold = F.col("__rows") * F.lit((support + floor) / 2)
    return items.where(F.col("it.item").isNotNull() & (F.col("it.count") >= threshold)).select(
        "column_name", F.col("it.item").cast("string").alias("value"), F.col("it.count").cast("double").alias("approx_count")
    )


def length_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate length quantiles per text column (rank error about 1/``accuracy``).

    Returns ``(column_name, p50, p90, p99)`` for the default probabilities;
    a column with only NULLs gets NULLs.
    """
    lengths = _unpivot(df, columns).select("column_name", F.length("v").alias("len"))
    q = lengths.groupBy("column_name").agg(F.percentile_approx("len", list(probabilities), accuracy).alias("q"))
    names = [f"p{round(p * 100)}" for p in probabilities]
    return q.select("column_name", *[F.col("q")[i].cast("int").alias(nm) for i, nm in enumerate(names)])
