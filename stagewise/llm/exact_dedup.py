"""Exact duplicate texts, found by a tree merge of sorted digest runs.

Every partition of the input becomes one run: its rows' text digests in sorted
order. Rounds of merging then combine a fixed number of runs at a time. Each
merge keeps, for every digest, the smallest document id and the number of rows
seen, so a text held by a large share of all rows never sends more than one row
per run to a merge. Two rows count as equal only when the SHA-256 of their whole
normalised texts agrees, which every merge compares in full.

Everything runs as DataFrame expressions. Defined cases: a null text is an empty
text; a row without an id is kept only when no equal row has one; of rows that
share both id and text, exactly one is kept; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.common import read, saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space replaced by one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


def digest_runs(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One sorted run per partition: (run, row, id, digest); ``row`` tells repeated rows apart."""
    rows = docs.select(
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("id"),
        text_digest(F.col(text)).alias("digest"),
    )
    return saved(rows.sortWithinPartitions("digest", "id", "row"), "digest_runs")


def merge_runs(runs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Merge ``fan_in`` runs at a time until one is left: (digest, keep, size).

    ``keep`` is the row to retain, ordered by id (missing ids last), then row.
    """
    last = runs.agg(F.max("run")).first()[0] or 0
    merged = runs.select(
        "run", "digest", F.struct(F.col("id").isNull().alias("no_id"), "id", "row").alias("keep"), F.lit(1).cast("long").alias("size")
    )
    while True:
        last //= fan_in
        merged = merged.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), "digest").agg(
            F.min("keep").alias("keep"), F.sum("size").alias("size")
        )
        if last == 0:
            return merged.drop("run")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fan_in: int = 16) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256."""
    runs = digest_runs(docs, doc_id, text)
    groups = merge_runs(runs, fan_in)
    return runs.join(groups, "digest").select(
        F.col("id").alias(doc_id),
        F.col("keep.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no row with a smaller id has, with all their columns."""
    runs = digest_runs(docs, doc_id, text)
    groups = merge_runs(runs)
    # Rows that share id and text are told apart only where there are any.
    keepers = (
        runs.join(groups, "digest")
        .where(F.col("id").eqNullSafe(F.col("keep.id")))
        .groupBy(F.col("id").alias("__id"), F.col("digest").alias("__digest"))
        .agg((F.count("*") > 1).alias("__tied"))
    )
    rows = docs.withColumn("__text", text_digest(F.col(text)))
    found = rows.join(keepers, F.col("__digest").eqNullSafe(F.col("__text")) & F.col("__id").eqNullSafe(F.col(doc_id)))
    once = found.where(~F.col("__tied"))
    tied = found.where("__tied").dropDuplicates(["__id", "__digest"])
    return once.unionByName(tied).select(*[F.col(f"`{c}`") for c in docs.columns])


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    return exact_duplicates(read(spark, folder, "documents"))


#: The same result in DuckDB SQL, for tables without repeated ids.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
