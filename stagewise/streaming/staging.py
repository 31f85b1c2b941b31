"""Streaming staging jobs over folders of arriving staging files.

``stage_stream`` cleans rows as files arrive and appends each row once: the
repeat check is Spark's streaming ``dropDuplicates`` over all columns, whose
state lives in the state store (partitioned across the cluster, kept in the
checkpoint), so a repeat is caught however late it arrives. The Parquet sink
and the checkpoint together make the output exactly-once across stops and
restarts. Date columns stay cleaned text: an all-or-nothing typing decision
over an unbounded stream is never final.

``profile_stream`` keeps a running profile per load batch. Each micro-batch
is summarised to ``(load_id, tc_id, staged_at, rows)`` in a folder of its own,
split into a fixed number of buckets of load ids; a rerun of the same
micro-batch replaces the same folder. The profiles of the load batches it
touched are then computed again from their buckets and written beside those of
earlier micro-batches; the latest one counts. Late rows are counted against
the batch's earliest row so far, never dropped, so the final profile does not
depend on arrival order.

A trigger takes files up to a number of bytes, so a large backlog runs in few
large micro-batches.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from stagewise.functions.text import clean_id
from stagewise.operators.cleaning import clean_columns, normalize_headers

log = logging.getLogger(__name__)

#: Bytes of files that one trigger takes (at least one file).
TRIGGER_BYTES = 64 << 30

#: Parts that load ids are hashed into, for any number of load ids.
BUCKETS = 64

SUMMARY_SCHEMA = "load_id string, tc_id string, staged_at timestamp_ntz, rows bigint, batch bigint, bucket int"

PROFILE_SCHEMA = (
    "load_id string, row_count bigint, distinct_items bigint, first_staged_at timestamp_ntz, "
    "last_staged_at timestamp_ntz, late_rows bigint"
)

#: Seconds to wait for the last progress report of a finished query.
REPORT_WAIT = 120


def read_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", trigger_bytes: int = TRIGGER_BYTES) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream (schema taken from the files present).

    ``source_dir`` may be a pattern, and ``glob`` matches the names of the files themselves.
    """
    schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("maxBytesPerTrigger", trigger_bytes)
        .parquet(source_dir)
    )


@dataclass
class StreamRun:
    """A finished (available-now) run: progress of each trigger."""

    query_id: str
    progress: list[dict] = field(default_factory=list)

    @property
    def dropped_per_trigger(self) -> list[int]:
        out = []
        for p in self.progress:
            n = 0
            for op in p.get("stateOperators", []):
                n += int(op.get("customMetrics", {}).get("numDroppedDuplicateRows", 0) or 0)
            out.append(n)
        return out


class _Progress(StreamingQueryListener):
    """Every progress report of the session's queries; Spark itself remembers only the latest."""

    def __init__(self) -> None:
        self.reports: dict[str, list[dict]] = {}
        self.ended: dict[str, threading.Event] = {}

    def end_of(self, run_id: str) -> threading.Event:
        return self.ended.setdefault(run_id, threading.Event())

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.reports.setdefault(str(event.progress.runId), []).append(json.loads(event.progress.json))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.end_of(str(event.runId)).set()


def _run_available(spark: SparkSession, writer: DataStreamWriter) -> StreamRun:
    """Process everything present, then stop; the report covers every trigger."""
    progress = _Progress()
    spark.streams.addListener(progress)
    try:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if not progress.end_of(str(q.runId)).wait(REPORT_WAIT):
            log.warning("query %s: the last progress reports did not arrive", q.id)
    finally:
        spark.streams.removeListener(progress)
    return StreamRun(str(q.id), progress.reports.get(str(q.runId), []))


def stage_stream(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    trigger_bytes: int = TRIGGER_BYTES,
    available_now: bool = True,
) -> StreamRun | StreamingQuery:
    """Stage rows continuously: clean, drop repeats seen at any time, append to ``target_dir``.

    With ``available_now`` the job processes every file present and stops
    (returning the per-trigger progress, including rows dropped as repeats);
    otherwise it returns the running query. Restarting with the same
    ``checkpoint_dir`` resumes without loss or repeats.
    """
    raw = read_stream(spark, source_dir, glob, trigger_bytes)
    staged = clean_columns(normalize_headers(raw)).dropDuplicates()
    writer = staged.writeStream.format("parquet").option("path", target_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.outputMode("append")
    if available_now:
        run = _run_available(spark, writer)
        log.info("stream staging dropped per trigger: %s", run.dropped_per_trigger)
        return run
    return writer.start()


def _profile_of(summaries: DataFrame) -> DataFrame:
    per_load = summaries.groupBy("load_id").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("tc_id").alias("distinct_items"),
        F.min("staged_at").alias("first_staged_at"),
        F.max("staged_at").alias("last_staged_at"),
    )
    first = per_load.select(F.col("load_id").alias("__l"), "first_staged_at")
    late = (
        summaries.join(first, summaries["load_id"].eqNullSafe(first["__l"]))
        .where(F.col("staged_at") > F.col("first_staged_at") + F.expr("INTERVAL 24 HOURS"))
        .groupBy("load_id")
        .agg(F.sum("rows").alias("late_rows"))
        .withColumnRenamed("load_id", "__ll")
    )
    out = per_load.join(late, per_load["load_id"].eqNullSafe(late["__ll"]), "left")
    return out.select(
        "load_id",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("distinct_items").cast("bigint").alias("distinct_items"),
        "first_staged_at",
        "last_staged_at",
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
    )


def _profile_writer(spark: SparkSession, summary_dir: str, profile_dir: str) -> Callable[[DataFrame, int], None]:
    """Adds one micro-batch to the summaries and renews the profiles of its load batches."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("load_id"), F.lit(BUCKETS)).cast("int")
        summary = batch.groupBy("load_id", "tc_id", "staged_at").agg(F.count(F.lit(1)).alias("rows"))
        # Rebalancing puts a bucket into few files, but splits a bucket that holds much of the rows.
        parts = summary.withColumn("bucket", bucket).hint("rebalance", F.col("bucket"))
        parts.write.mode("overwrite").partitionBy("bucket").parquet(f"{summary_dir}/batch={batch_id}")
        # A rerun may find folders of its own first try, never of later micro-batches.
        summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(summary_dir)
        new = summaries.where(F.col("batch") == batch_id)
        buckets = [r.bucket for r in new.select("bucket").distinct().collect()]
        touched = new.select(F.col("load_id").alias("touched")).distinct()
        known = summaries.where(F.col("bucket").isin(buckets))
        again = known.join(touched, known["load_id"].eqNullSafe(touched["touched"]), "left_semi")
        _profile_of(again).write.mode("overwrite").parquet(f"{profile_dir}/batch={batch_id}")

    return on_batch


def profile_stream(
    spark: SparkSession,
    source_dir: str,
    summary_dir: str,
    profile_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    trigger_bytes: int = TRIGGER_BYTES,
    available_now: bool = True,
) -> StreamRun | StreamingQuery:
    """Keep the profile of each load batch in ``profile_dir`` as files arrive (see ``read_profile``)."""
    raw = normalize_headers(read_stream(spark, source_dir, glob, trigger_bytes))
    rows = raw.select(
        clean_id(F.col("LOAD_ID")).alias("load_id"),
        clean_id(F.col("TC_ID")).alias("tc_id"),
        F.col("STAGED_AT").alias("staged_at"),
    )
    writer = rows.writeStream.foreachBatch(_profile_writer(spark, summary_dir, profile_dir))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        return _run_available(spark, writer)
    return writer.start()


def read_profile(spark: SparkSession, profile_dir: str) -> DataFrame:
    """The latest profile of each load batch."""
    p = spark.read.schema(f"{PROFILE_SCHEMA}, batch bigint").parquet(profile_dir)
    values = [c for c in p.columns if c not in ("load_id", "batch")]
    latest = p.groupBy("load_id").agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select("load_id", "latest.*")
