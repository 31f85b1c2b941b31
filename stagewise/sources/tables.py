"""Reading the staging and master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.functions.text import clean_id


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """A pattern that matches only ``table_path``, be it one file or a folder of part files.

    A stream reads a plain path only if it is a folder; the braces make it a pattern.
    """
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_batch(df: DataFrame, load_id: str, id_column: str = "load_id", exact: bool = False) -> DataFrame:
    """The rows of one load batch of a shared staging table.

    Identifiers are compared as cleaned (stripped, upper-cased), so padding or
    case drift does not matter. A first pass over the identifier column alone
    finds how this one identifier is spelled; the rows are then read by those
    raw values, which Parquet pushes down and which prune partitions. When the
    column is known to be clean, ``exact=True`` skips the first pass.
    """
    if exact:
        return df.where(F.col(id_column) == F.lit(load_id))
    same = clean_id(F.col(id_column)) == clean_id(F.lit(load_id))
    spellings = [r[0] for r in df.where(same).select(id_column).distinct().collect()]
    return df.where(F.col(id_column).isin(spellings))
