"""Comparing the versions of a file that was loaded more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_two_batches(rows: DataFrame, file: str, batch: str, time: str) -> DataFrame:
    """Per file the newest batch and the one before it: ``(file, newest, previous)``.

    Batches are ordered by their first ``time``, then by id, NULL being least.
    Files with one batch are left out.
    """
    batches = rows.groupBy(F.col(file).alias("file"), F.col(batch).alias("newest")).agg(F.min(time).alias("began"))
    order = Window.partitionBy("file").orderBy(F.desc_nulls_last("began"), F.desc_nulls_last("newest"))
    # The previous id may itself be NULL; in a struct that differs from having no previous batch.
    previous = F.lead(F.struct(F.col("newest").alias("id"))).over(order)
    last = batches.withColumn("previous", previous).withColumn("turn", F.row_number().over(order))
    return last.where("turn = 1 AND previous IS NOT NULL").select("file", "newest", F.col("previous.id").alias("previous"))


def changed_rows(
    rows: DataFrame, content: Sequence[str], key: Sequence[Column], file: str = "SOURCE_FILE", batch: str = "LOAD_ID", time: str = "STAGED_AT"
) -> DataFrame:
    """Rows of each file's newest batch whose ``content`` no row of the previous batch has.

    Returns the rows with ``previous_load_id`` and ``change``: ``changed`` if the
    previous batch has a row with the same ``key``, else ``new``. NULLs are equal.
    Columns outside ``content`` don't count, so a row that only moved is no change.

    The batches to compare are chosen first; only their rows are shuffled. The previous
    batch is reduced to distinct contents and keys, so repeated rows never multiply.
    """
    last = last_two_batches(rows, file, batch, time)
    same_file = F.col(file).eqNullSafe(F.col("file"))
    newest = rows.join(last, same_file & F.col(batch).eqNullSafe(F.col("newest"))).drop("newest")
    before = rows.join(last, same_file & F.col(batch).eqNullSafe(F.col("previous")))
    # Structs are equal when all their fields are, NULLs included.
    contents = before.select(F.struct("file", *content).alias("old_content")).distinct()
    keys = before.select(F.struct("file", *key).alias("old_key")).distinct()
    changed = newest.join(contents, F.struct("file", *content) == F.col("old_content"), "left_anti")
    found = changed.join(keys, F.struct("file", *key) == F.col("old_key"), "left")
    change = F.when(F.col("old_key").isNull(), "new").otherwise("changed")
    return found.select(*rows.columns, F.col("previous").alias("previous_load_id"), change.alias("change"))
