"""Staging jobs: clean, deduplicate, type and write staged tables.

A staged table holds no empty strings: blanks become NULL, identifiers are
stripped and upper-cased, statuses normalised, exact repeats dropped, and
date columns typed all or nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession

from stagewise.operators.cleaning import (
    DateDecision,
    apply_date_decisions,
    clean_columns,
    decide_dates,
    dedup_rows,
    normalize_headers,
)
from stagewise.sinks.tables import observe_rows, observed_rows, table_name, write_table
from stagewise.sources.tables import read_batch, read_table

log = logging.getLogger(__name__)

ITEM_STAGE_TABLE = "item_stage"


@dataclass
class StagingReport:
    """What a staging run did: rows read, dropped and kept, and date typing."""

    rows_read: int | None = None
    rows_dropped: int | None = None
    rows_kept: int | None = None
    dates: list[DateDecision] = field(default_factory=list)
    _read: Observation | None = None
    _kept: Observation | None = None

    @property
    def dates_left_as_text(self) -> dict[str, str | None]:
        return {d.column: d.example_failure for d in self.dates if not d.converted}

    def collect_counts(self) -> StagingReport:
        self.rows_read = observed_rows(self._read)
        self.rows_kept = observed_rows(self._kept)
        if self.rows_read is not None and self.rows_kept is not None:
            self.rows_dropped = self.rows_read - self.rows_kept
        return self

    def log(self, what: str) -> None:
        log.info(
            "%s: read %s, dropped %s repeats, kept %s; dates left as text: %s",
            what, self.rows_read, self.rows_dropped, self.rows_kept, self.dates_left_as_text,
        )


@dataclass
class Staged:
    frame: DataFrame
    report: StagingReport


def stage_frame(
    raw: DataFrame,
    na_values: tuple[str, ...] = ("",),
    to_text: bool = False,
    dedup: bool = True,
    type_dates: bool = True,
    dates_before_dedup: bool = False,
    observe: bool = False,
) -> Staged:
    """Clean, deduplicate and type a raw frame; lazy except for the date decision.

    The all-or-nothing date decision is taken over the cleaned rows before
    repeats are removed: dropping exact repeats never changes the set of
    values in a column, so the outcome is the same and the decision needs no
    shuffle. Its aggregate reads only the date columns.
    """
    report = StagingReport()
    cleaned = clean_columns(normalize_headers(raw), na_values=na_values, to_text=to_text)
    if observe:
        cleaned, report._read = observe_rows(cleaned, "rows_read")
    if type_dates:
        report.dates = decide_dates(cleaned)
    if dates_before_dedup:
        out = apply_date_decisions(cleaned, report.dates)
        out = dedup_rows(out) if dedup else out
    else:
        out = dedup_rows(cleaned) if dedup else cleaned
        out = apply_date_decisions(out, report.dates)
    if observe:
        out, report._kept = observe_rows(out, "rows_kept")
    return Staged(out, report)


def write_staged(staged: Staged, target: str, what: str = "staging") -> Staged:
    """Write a staged frame as a table (replacing it) and read the table back."""
    name = write_table(staged.frame, target)
    staged.report.collect_counts().log(what)
    spark = staged.frame.sparkSession
    return Staged(spark.table(name), staged.report)


def staged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """S: the whole item staging table cleaned, deduplicated and typed (lazy)."""
    return stage_frame(read_table(spark, data_dir, "item_staging")).frame


def stage_item_table(spark: SparkSession, data_dir: str, target: str = ITEM_STAGE_TABLE) -> Staged:
    """Stage all of ``item_staging`` into ``target``, with a report."""
    staged = stage_frame(read_table(spark, data_dir, "item_staging"), observe=True)
    return write_staged(staged, target, "stage_items")


def clone_item_batch_table(
    spark: SparkSession, data_dir: str, load_id: str, target: str | None = None
) -> Staged:
    """One batch of the shared item staging table as its own staged table.

    Repeats are removed before date typing, and the date decision covers
    this batch alone.
    """
    raw = read_batch(read_table(spark, data_dir, "item_staging"), load_id)
    staged = stage_frame(raw, observe=True)
    return write_staged(staged, target or table_name(f"item_batch_{load_id}"), f"clone {load_id}")


def staged_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """B: all staged BOM lines cleaned and deduplicated (no dates to type)."""
    return stage_frame(read_table(spark, data_dir, "bom_staging"), type_dates=False).frame


def clone_bom_batch_table(
    spark: SparkSession, data_dir: str, load_id: str, target: str | None = None
) -> Staged:
    raw = read_batch(read_table(spark, data_dir, "bom_staging"), load_id)
    staged = stage_frame(raw, type_dates=False, observe=True)
    return write_staged(staged, target or table_name(f"bom_batch_{load_id}"), f"clone bom {load_id}")
