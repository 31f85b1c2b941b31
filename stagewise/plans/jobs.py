"""Runnable jobs over a data folder: each takes ``(spark, data_dir)``.

``data_dir`` holds the staging and master tables as ``<name>.parquet``.
Each job returns a DataFrame; jobs that stage or export also write their
table or files and return what was written, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.operators import bom, cleaning, edit, reconcile, sketches, versions
from stagewise.plans import item_checks as C
from stagewise.plans.item_checks import ItemContext
from stagewise.plans.item_pack import CHANGE_RULES, ITEM_PACK
from stagewise.plans.loads import export_workbooks
from stagewise.plans.packs import (
    append_audit_log,
    fill_placeholders,
    findings_sink,
    parse_pack_file,
    run_pack,
    sql_rules,
    summarize_pack,
    utc_now,
)
from stagewise.plans.staging import (
    clone_bom_batch_table,
    clone_item_batch_table,
    stage_frame,
    stage_item_table,
    staged_bom,
    staged_items,
)
from stagewise.sinks.files import safe_file_name
from stagewise.sinks.loader import HEADER, write_loader_input, write_loader_inputs
from stagewise.sinks.tables import write_routed, write_sized_table, write_table
from stagewise.sinks.workbook import write_workbooks
from stagewise.sources.extract import extract_sources, table_slices
from stagewise.sources.files import read_workbooks
from stagewise.sources.tables import read_table, table_pattern
from stagewise.streaming.staging import profile_stream, read_profile, stage_stream
from stagewise.workspace import cut_lineage, fresh_path

log = logging.getLogger(__name__)

# Batches that the batch-copy jobs take when none is given.
DEFAULT_ITEM_BATCH = "L000-00001"
DEFAULT_BOM_BATCH = "B000-00000"


def _ctx(spark: SparkSession, data_dir: str, staged: str | None = None) -> ItemContext:
    """The context of a check: over the table ``staged``, or the freshly cleaned staging table."""
    return ItemContext(spark, data_dir, staged=spark.table(staged) if staged else None)


def check_job(check: Callable[[ItemContext], DataFrame], once: bool = False, dates: bool = False) -> Callable[..., DataFrame]:
    """A check as a job ``(spark, data_dir, staged=None)``.

    Name a staged or corrected table in ``staged`` to check it as it is; by
    default the job cleans the item staging table first. ``once`` is for
    checks that read the staged rows several times: they are computed once,
    with typed dates if ``dates`` is set.
    """

    @wraps(check, assigned=("__name__", "__qualname__", "__doc__"))
    def job(spark: SparkSession, data_dir: str, staged: str | None = None) -> DataFrame:
        ctx = _ctx(spark, data_dir, staged)
        return check(ctx.materialized(typed=dates) if once else ctx)

    return job


# --- staging --------------------------------------------------------------


def stage_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the whole item staging table into the ``item_stage`` table."""
    return stage_item_table(spark, data_dir).frame


def clone_item_batch(spark: SparkSession, data_dir: str, load_id: str = DEFAULT_ITEM_BATCH) -> DataFrame:
    """Copy one item load batch into its own staged table."""
    return clone_item_batch_table(spark, data_dir, load_id).frame


def clone_bom_batch(spark: SparkSession, data_dir: str, load_id: str = DEFAULT_BOM_BATCH) -> DataFrame:
    """Copy one BOM load batch into its own cleaned, deduplicated table."""
    return clone_bom_batch_table(spark, data_dir, load_id).frame


def coerce_item_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each staged date column converts, and the values that block it."""
    cleaned = stage_frame(read_table(spark, data_dir, "item_staging"), type_dates=False).frame
    decisions = cleaning.decide_dates(cleaned)
    return cleaning.date_decisions_frame(spark, decisions)


def storage_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage type and width of each staged text or date column."""
    staged = stage_frame(read_table(spark, data_dir, "item_staging"))
    return cleaning.storage_types(staged.frame, staged.report.dates)


def describe_staged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and nullability of each staged column."""
    return edit.describe_table(_ctx(spark, data_dir).s)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blanks, NA words, distinct values and longest value of each raw text column."""
    return sketches.text_profile(read_table(spark, data_dir, "item_staging"))


# --- checks over S ----------------------------------------------------------


staged_row_count = check_job(C.staged_row_count)
distinct_item_count = check_job(C.distinct_item_count)
sample_staged_rows = check_job(C.sample_staged_rows)
null_counts = check_job(C.null_counts)
revision_value_counts = check_job(C.revision_value_counts)
status_value_counts = check_job(C.status_value_counts)
date_decades = check_job(C.date_decades)
items_staged_twice = check_job(C.items_staged_twice, once=True, dates=True)
item_suffix_counts = check_job(C.item_suffix_counts)
items_double_suffix = check_job(C.items_double_suffix)
items_missing_p_suffix = check_job(C.items_missing_p_suffix)
items_multi_revision = check_job(C.items_multi_revision)
revisions_same_creation_date = check_job(C.revisions_same_creation_date)
null_revision_rows = check_job(C.null_revision_rows)
null_name_rows = check_job(C.null_name_rows)
items_many_alt_ids = check_job(C.items_many_alt_ids)
alt_ids_many_items = check_job(C.alt_ids_many_items)
length_violations = check_job(C.length_violations)
pattern_violations = check_job(C.pattern_violations)
non_ascii_names = check_job(C.non_ascii_names)
control_char_rows = check_job(C.control_char_rows)
uom_domain = check_job(C.uom_domain)
invalid_uom_symbols = check_job(C.invalid_uom_symbols)
invalid_uom_codes = check_job(C.invalid_uom_codes)
owning_group_counts = check_job(C.owning_group_counts)
batch_issue_counts = check_job(C.batch_issue_counts)
verify_item_load = check_job(C.verify_item_load, once=True, dates=True)


# --- reconciliation -----------------------------------------------------------


items_in_warehouse = check_job(C.items_in_warehouse)
items_at_site_unowned = check_job(C.items_at_site_unowned)
alt_ids_in_use = check_job(C.alt_ids_in_use)
alt_id_conflicts = check_job(C.alt_id_conflicts)
revision_changes = check_job(C.revision_changes)
existing_multi_revision = check_job(C.existing_multi_revision)
status_changes = check_job(C.status_changes)
name_changes = check_job(C.name_changes)
description_changes = check_job(C.description_changes)
type_changes = check_job(C.type_changes)
uom_changes = check_job(C.uom_changes)
change_records = check_job(C.change_records, once=True)
items_known_by_other_id = check_job(C.items_known_by_other_id, once=True)
site_copy_conflicts = check_job(C.site_copy_conflicts)


def subtype_changes(
    spark: SparkSession, data_dir: str, relations: DataFrame, subtypes: Sequence[DataFrame], staged: str | None = None
) -> DataFrame:
    """Existing items whose staged engineering type differs from the type on their master form.

    ``relations`` and ``subtypes`` are the link tables of the product-data system, as in
    ``reconcile.subtype_changes``.
    """
    ctx = _ctx(spark, data_dir, staged)
    return reconcile.subtype_changes(ctx.st, ctx.master_items, relations, subtypes)


# --- loading ----------------------------------------------------------------------


def write_staged_sized(spark: SparkSession, data_dir: str, target: str = "item_stage_sized") -> DataFrame:
    """Write the staged items with sized text columns; one row per column of the written table.

    Widths leave room beyond the longest value, so no value is cut. Returns the types that
    the table declares and the values it holds.
    """
    raw = read_table(spark, data_dir, "item_staging")
    staged = stage_frame(raw)
    # Removing repeats changes no greatest length, so the widths need no shuffle.
    cleaned = stage_frame(raw, dedup=False, type_dates=False).frame
    widths = {r.column_name: r.width for r in cleaning.storage_types(cleaned, staged.report.dates).collect() if r.width}
    return edit.describe_values(spark, write_sized_table(staged.frame, target, widths))


def split_ready_items(
    spark: SparkSession, data_dir: str, ready: str = "item_load", held: str = "item_quarantine", staged: str | None = None
) -> DataFrame:
    """Split the staged items into rows to load and rows held back with the checks they fail.

    One pass writes both tables: ``ready`` has the columns of the staged table, ``held`` also
    ``issues``. The numbers of rows are logged. Returns all rows, ready ones with NULL issues.
    """
    ctx = _ctx(spark, data_dir, staged)
    columns = ctx.s.columns
    route = F.when(F.col("issues").isNull(), "ready").otherwise("held")
    rows = write_routed(C.items_with_issues(ctx), route, {"ready": (ready, columns), "held": (held, [*columns, "issues"])})
    log.info("%d rows ready in %s, %d held in %s", rows["ready"], ready, rows["held"], held)
    loadable = spark.table(ready).withColumn("issues", F.lit(None).cast("string"))
    return loadable.unionByName(spark.table(held))


def new_item_records(spark: SparkSession, data_dir: str, directory: str | None = None, staged: str | None = None) -> DataFrame:
    """Write the bulk load file of staged items the warehouse doesn't hold yet; the records written.

    Workbooks with upper-case headers go to a folder ``new_item_records_<rows>`` below
    ``directory`` (by default a new folder below the shared root). No records, no folder.
    """
    current = cut_lineage(C.current_new_items(_ctx(spark, data_dir, staged)))
    return _write_new_items(current, directory)


def _write_new_items(current: DataFrame, directory: str | None) -> DataFrame:
    records = current.select(*C.RECORD_COLUMNS)
    write_loader_inputs({"new_item_records": records}, directory or fresh_path(current.sparkSession, "new_items"), mode="bulk")
    return records.toDF(*map(str.lower, records.columns))


def run_item_load(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    """A whole item load: stage, quarantine, new item records and change files; accounts per load batch.

    The staged table is ``item_stage``, rows to load and rows held back go to ``item_load`` and
    ``item_quarantine``, files to ``directory`` (by default a new folder below the shared root).
    Returns per batch how many of its raw rows were repeats, held, placeholders, existing items,
    older rows of new items, or taken as new records. These counts add up to ``raw_rows``.
    """
    directory = directory or fresh_path(spark, "item_load")
    stage_item_table(spark, data_dir)
    split_ready_items(spark, data_dir, staged="item_stage")
    ctx = _ctx(spark, data_dir, "item_stage")
    current = cut_lineage(C.current_new_items(ctx))
    _write_new_items(current, f"{directory}/new_items")
    loader_input_files(spark, data_dir, f"{directory}/changes", staged="item_stage")
    raw = stage_frame(read_table(spark, data_dir, "item_staging"), dedup=False, type_dates=False).frame
    return C.load_accounts(ctx, raw, current)


def batch_reload_diff(spark: SparkSession, data_dir: str, table: str = "item_reloads") -> DataFrame:
    """Rows of each file's newest load batch that its previous batch doesn't have, new or changed."""
    rows = stage_frame(read_table(spark, data_dir, table), dedup=False, type_dates=False).frame
    content = rows.columns[rows.columns.index("TC_ID") :]
    key = [F.col("TC_ID"), F.upper("REVISION").alias("REVISION")]
    return cleaning.dedup_rows(versions.changed_rows(rows, content, key))


# --- ad hoc querying and editing ---------------------------------------------

# The correction used by the editing jobs: mark obsolete items as demo copies.
DEMO_ASSIGNMENT = {"TC_ID": "concat(coalesce(TC_ID, ''), '-DEMO')"}
DEMO_PREDICATE = "ITEM_STATUS = 'Obsolete'"


def select_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """TC_ID and NAME of staged rows whose unit is exactly ``EA``."""
    return edit.select_rows(_ctx(spark, data_dir).st, ["TC_ID", "NAME"], "UOM = 'EA'")


def distinct_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (ITEM_STATUS, REVISION_STATUS) pairs with their row counts."""
    return edit.distinct_counts(_ctx(spark, data_dir).st, ["ITEM_STATUS", "REVISION_STATUS"])


def preview_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new TC_ID of the rows the demo correction would change."""
    return edit.preview_update(
        _ctx(spark, data_dir).st, {"TC_ID": DEMO_ASSIGNMENT["TC_ID"]}, DEMO_PREDICATE, keep=["LOAD_ID", "SRC_ROW", "ITEM_STATUS"]
    )


def update_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the demo correction and save it as a new version of the staged table."""
    staged = stage_item_table(spark, data_dir).frame
    result = edit.update_rows(staged, DEMO_ASSIGNMENT, DEMO_PREDICATE)
    return edit.save_update(result, "item_stage").frame


# --- approximate profiles -----------------------------------------------------


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct staged item ids (HyperLogLog, about 1% error)."""
    return sketches.approx_distinct(_ctx(spark, data_dir).sc, "TC_ID", "distinct_items")


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated frequent values (at least 1% of rows) of item id, unit, status and owning group."""
    return sketches.frequent_values(_ctx(spark, data_dir).st, ["TC_ID", "UOM", "ITEM_STATUS", "OWNINGGROUP"])


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile length of each staged text column."""
    s = _ctx(spark, data_dir).s
    return sketches.length_quantiles(s, [c for c, t in s.dtypes if t == "string"])



# --- bill of materials ----------------------------------------------------------


def bom_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged BOM lines whose child is neither a staged item nor in the master."""
    b = staged_bom(spark, data_dir)
    # Only the set of staged ids matters, so cleaned rows serve without removing repeats.
    known = [_ctx(spark, data_dir).sc.select("TC_ID"), read_table(spark, data_dir, "master_items").select(F.upper("tc_id"))]
    out = bom.orphan_lines(b, known)
    return out.select(*[F.col(c).alias(c.lower()) for c in ("LOAD_ID", "PARENT_TC_ID", "CHILD_TC_ID", "SEQ_NO")])


def bom_bad_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged BOM lines whose quantity is not a positive decimal number."""
    out = bom.bad_quantities(staged_bom(spark, data_dir))
    return out.select(*[F.col(c).alias(c.lower()) for c in ("LOAD_ID", "PARENT_TC_ID", "CHILD_TC_ID", "QUANTITY")])


def bom_lines_staged_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """BOM lines repeating parent, revision (any case), find number and child within a load."""
    b = staged_bom(spark, data_dir)
    keys = [F.col("LOAD_ID"), F.col("PARENT_TC_ID"), F.upper("PARENT_REVISION"), F.col("SEQ_NO"), F.col("CHILD_TC_ID")]
    out = bom.repeated_lines(b, keys)
    cols = ("LOAD_ID", "PARENT_TC_ID", "PARENT_REVISION", "SEQ_NO", "CHILD_TC_ID", "QUANTITY")
    return out.select(*[F.col(c).alias(c.lower()) for c in cols], "cnt")


def bom_cycle_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items on a loop of the staged BOM structure (they would contain themselves)."""
    return bom.cycle_members(bom.bom_edges(staged_bom(spark, data_dir)))


def bom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth of every item of the staged BOM structure below its nearest top assembly."""
    return bom.levels(bom.bom_edges(staged_bom(spark, data_dir)))


def bom_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top assembly that contains each staged item, with the path length down to it."""
    return bom.where_used(bom.bom_edges(staged_bom(spark, data_dir)))


# --- rule pack ------------------------------------------------------------------

#: A small pack in SQL: what a site's data steward looks at before a load.
SITE_PACK_SQL = """
-- ISSUE items without a name
SELECT DISTINCT TC_ID FROM IDENTIFIER(:table) WHERE NAME IS NULL AND TC_ID IS NOT NULL;

-- ISSUE obsolete items that the site still owns
SELECT DISTINCT s.TC_ID
FROM IDENTIFIER(:table) s JOIN master_items m ON s.TC_ID = upper(m.tc_id)
WHERE upper(s.ITEM_STATUS) = 'OBSOLETE' AND m.site = :site AND m.owning_site IS NULL;

-- Items new to the site
SELECT DISTINCT s.TC_ID
FROM IDENTIFIER(:table) s LEFT ANTI JOIN (SELECT upper(tc_id) AS tc_id FROM master_items WHERE site = :site) m
  ON s.TC_ID = m.tc_id
WHERE s.TC_ID IS NOT NULL;

-- Units in use
SELECT UOM, count(*) AS cnt FROM IDENTIFIER(:table) GROUP BY UOM;
"""


def pack_run_log(spark: SparkSession, data_dir: str, clock: Callable[[], dt.datetime] = utc_now) -> DataFrame:
    """Run the 54-rule item pack over the staged items; append and return the audit rows.

    The staged table is written once, and every rule reads the columns it needs from
    its files. They aren't cached: that would take the memory that joins and groupings need.
    """
    ctx = ItemContext(spark, data_dir, staged=stage_item_table(spark, data_dir).frame)
    run = run_pack(
        spark, ITEM_PACK, ctx, table_name="ITEM_STAGE", mode="REPORT", package="ITEM_LOAD",
        clock=clock, fuse_over=lambda c: c.st,
    )
    append_audit_log(run)
    return run.log


def sql_pack_counts(
    spark: SparkSession, data_dir: str, pack: str = SITE_PACK_SQL, site: str = "ALD", staged: str | None = None
) -> DataFrame:
    """Run a pack of named SQL statements over the staged items: ``(rule, severity, rows, error)``.

    ``pack`` is the text of a pack file. Its statements read the staged table as
    ``IDENTIFIER(:table)`` and the chosen site as ``:site``; the master tables are
    the views ``master_items``, ``master_revisions`` and ``alt_ids``. ``staged`` names
    the table to check; by default the item staging table is staged first.
    """
    if staged is None:
        staged = "item_stage_sql"
        stage_item_table(spark, data_dir, staged)
    for name in ("master_items", "master_revisions", "alt_ids"):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    rules = sql_rules(parse_pack_file(pack), {"table": staged, "site": site})
    run = run_pack(spark, rules, _ctx(spark, data_dir, staged), table_name=staged)
    found = [(o.rule.name, o.rule.severity, o.rows, o.error) for o in run.outcomes]
    return spark.createDataFrame(found, "rule string, severity string, rows bigint, error string")


def run_sql_pack(
    spark: SparkSession, data_dir: str, pack_file: str, site: str, directory: str | None = None, staged: str | None = None
) -> DataFrame:
    """Run a file of named SQL statements over the staged items: ``(seq, sql_name, result)``.

    In the file, ``{py_table_name}`` stands for the staged table and ``{py_linked_server}`` for
    the site; the master tables are views. A pack with a missing or repeated title is refused
    before anything runs. Each statement's rows are written below ``directory`` (by default a new
    folder below the shared root), and the run is added to the run log. ``result`` is the number of
    rows, NULL for a statement that failed.
    """
    target = staged or "item_stage_sql"
    text = spark.read.text(pack_file, wholetext=True).first()[0]
    rules = sql_rules(parse_pack_file(fill_placeholders(text, {"py_table_name": target, "py_linked_server": site})))
    if staged is None:
        stage_item_table(spark, data_dir, target)
    for name in ("master_items", "master_revisions", "alt_ids"):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    sink = findings_sink(directory or fresh_path(spark, "findings"))
    run = run_pack(spark, rules, _ctx(spark, data_dir, target), table_name=target, sink=sink)
    append_audit_log(run)
    return run.log.select("seq", "sql_name", "result")


def recheck_corrected_items(
    spark: SparkSession, data_dir: str, assignment: dict[str, str] = DEMO_ASSIGNMENT, where: str = DEMO_PREDICATE
) -> DataFrame:
    """Correct the staged items and run the whole item pack before and after: ``(sql_name, result_before, result_after)``.

    The corrected table is saved as a new version and checked as saved, so rows that the
    correction makes equal all count. Both runs are added to the run log.
    """
    staged = stage_item_table(spark, data_dir).frame
    corrected = edit.save_update(edit.update_rows(staged, assignment, where), "item_stage")
    results = []
    for name, frame in (("item_stage", staged), (corrected.table, corrected.frame)):
        ctx = ItemContext(spark, data_dir, staged=frame)
        run = run_pack(spark, ITEM_PACK, ctx, table_name=name, fuse_over=lambda c: c.st)
        append_audit_log(run)
        results.append([o.rows for o in run.outcomes])
    rows = list(zip([r.name for r in ITEM_PACK], *results, strict=True))
    return spark.createDataFrame(rows, "sql_name string, result_before bigint, result_after bigint")


def pack_findings_files(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    """Run the item pack in report mode, writing each non-empty rule's findings.

    Each rule with rows is written as Parquet to ``<rule> - Rows <n>`` below
    ``directory`` (by default a new folder below the shared root), headers
    upper-cased. Returns ``(rule, folder, rows)`` per rule; an empty rule has
    no folder, a failed one no row count.
    """
    directory = directory or fresh_path(spark, "findings")
    ctx = ItemContext(spark, data_dir, staged=stage_item_table(spark, data_dir).frame)
    run = run_pack(spark, ITEM_PACK, ctx, table_name="ITEM_STAGE", sink=findings_sink(directory))
    rows = [
        (o.rule.name, f"{directory}/{safe_file_name(o.rule.name)} - Rows {o.rows}" if o.rows else None, o.rows)
        for o in run.outcomes
    ]
    return spark.createDataFrame(rows, "rule string, folder string, rows bigint")


def summarize_item_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item pack's counting rules as (rule, group, count); writes nothing."""
    ctx = _ctx(spark, data_dir).materialized()
    return summarize_pack(ITEM_PACK, ctx, scalar_over=lambda c: c.st)


def loader_input_files(spark: SparkSession, data_dir: str, directory: str | None = None, staged: str | None = None) -> DataFrame:
    """Write the change records as loader input files, one per non-empty change rule.

    Files go to ``directory`` (by default a new folder below the shared root).
    Returns one row per line: the header, then each record's line.
    """
    ctx = _ctx(spark, data_dir, staged) if staged else _ctx(spark, data_dir).materialized()
    directory = directory or fresh_path(spark, "loader_inputs")
    parts = []
    for rule in CHANGE_RULES:
        records = cut_lineage(getattr(C, rule)(ctx).select("inp"))  # written and returned, computed once
        written = write_loader_input(records, directory, rule)
        if written is None:
            continue
        name, _ = written
        header = spark.createDataFrame([(name, HEADER)], "file_name string, line string")
        parts.append(header.unionByName(records.select(F.lit(name).alias("file_name"), F.col("inp").alias("line"))))
    if not parts:
        return spark.createDataFrame([], "file_name string, line string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- sources, extracts and exports ----------------------------------------------

# The site extract: every column of the site's rows.
SITE_EXTRACT = "SELECT * FROM {source}"


def consolidate_site_items(
    spark: SparkSession,
    data_dir: str,
    sources: str | list[str] = "all",
    target: str = "site_items",
    workbook_dir: str | None = None,
) -> DataFrame:
    """Run the site extract on every site source (in parallel) and write the union to ``target``.

    Unknown or failing sources are reported and skipped; if none answers the
    job fails. Column types are kept, and ``source`` records the site. With
    ``workbook_dir`` the union goes to workbooks instead, each with the
    extract's query text on a second sheet.
    """
    master = read_table(spark, data_dir, "master_items")
    registry = table_slices(master, "site")
    combined, report = extract_sources(spark, SITE_EXTRACT, registry, fresh_path(spark, "extract"), wanted=sources)
    typed = cleaning.map_source_types(combined)
    if workbook_dir:
        write_workbooks(typed, workbook_dir, freeze_cols=0, query_text=SITE_EXTRACT).collect()
        return typed
    name = write_table(typed, target)
    return spark.table(name)


def rows_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each site source contributes to the consolidated item extract (all sources).

    Every site source is the slice of the master with that site, so the
    contribution of each is counted in one scan of the master.
    """
    master = read_table(spark, data_dir, "master_items")
    return master.groupBy("site").agg(F.count(F.lit(1)).alias("row_count"))


def export_staged_workbooks(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    """Export the staged items as workbooks, one per partition, and return them read back.

    Files go to ``directory`` (by default a new folder below the shared root);
    reading them back with every cell as text checks the round trip.
    """
    directory = directory or fresh_path(spark, "exports", "item_stage")
    export_workbooks(staged_items(spark, data_dir), directory, freeze_cols=1)
    return read_workbooks(spark, directory, sheets="all").frame


# --- streaming ------------------------------------------------------------------


def stream_stage_items(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Stage the item staging files as a stream (all files available now) and return the output.

    ``base`` holds the output and the checkpoint; rerunning with the same base
    resumes where the previous run stopped.
    """
    base = base or fresh_path(spark, "streams", "stage_items")
    stage_stream(spark, table_pattern(data_dir, "item_staging"), f"{base}/staged", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/staged")


def stream_batch_profile(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Keep the per-load-batch profile as item staging files stream in; return the profile."""
    base = base or fresh_path(spark, "streams", "batch_profile")
    source = table_pattern(data_dir, "item_staging")
    profile_stream(spark, source, f"{base}/summaries", f"{base}/profile", f"{base}/checkpoint")
    return read_profile(spark, f"{base}/profile")
