"""The item-load checks: each is a function of an ``ItemContext``.

The context holds the staged item table S (see ``plans.staging``) and the
master data it is compared with. Every function returns a lazy DataFrame
with lower-case output column names; the rule pack and the query entry
points both build on them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.functions.text import CONTROL, MISPLACED, PROFILE_NA_WORDS, SPACE, SPECIAL, normalized_text
from stagewise.operators import checks as V
from stagewise.operators import reconcile as M
from stagewise.plans.staging import stage_frame, staged_items
from stagewise.sources.tables import read_table

# Length checks: label, column, largest allowed number of characters.
LENGTH_CHECKS = (
    ("TC_ID>30", "TC_ID", 30),
    ("TC_ID>32", "TC_ID", 32),
    ("ALTERNATEID>32", "ALTERNATEID", 32),
    ("NAME>30", "NAME", 30),
    ("NAME>32", "NAME", 32),
    ("NAME2>30", "NAME2", 30),
    ("DESCRIPTION>240", "DESCRIPTION", 240),
)

# Pattern checks: label, column, Java regular expression.
PATTERN_CHECKS = (
    ("TC_ID:SPACE", "TC_ID", SPACE),
    ("TC_ID:MISPLACED", "TC_ID", MISPLACED),
    ("TC_ID:SPECIAL", "TC_ID", SPECIAL),
    ("ALTERNATEID:SPACE", "ALTERNATEID", SPACE),
    ("ALTERNATEID:MISPLACED", "ALTERNATEID", MISPLACED),
    ("ALTERNATEID:SPECIAL", "ALTERNATEID", SPECIAL),
    ("ALTERNATEID:COLON", "ALTERNATEID", ":"),
    ("DESCRIPTION:PIPE", "DESCRIPTION", r"\|"),
)

# Ids that stand for no item, and the columns of a new item's record.
PLACEHOLDER_ID = "TBD"
RECORD_COLUMNS = (
    "TC_ID", "ALTERNATEID", "REVISION", "REV_CREATION_DATE", "NAME", "NAME2", "DESCRIPTION", "UOM", "ENGINEERING_TYPE",
    "ITEM_STATUS", "REVISION_STATUS", "REV_RELEASE_DATE", "TRACEABILITY",
)

NON_ASCII_COLUMNS = ("NAME", "NAME2")
DATE_DECADE_COLUMNS = ("REV_RELEASE_DATE", "REV_CREATION_DATE")
STATUS_COLUMNS = ("ITEM_STATUS", "REVISION_STATUS")
CONTROL_COLUMNS = ("DESCRIPTION", "NAME")


@dataclass
class ItemParams:
    """Parameters of the item pack."""

    site: str = "ALD"
    unit_list: str = "units"
    unit_marker: str = "ERP"
    sample_size: int = 200


@dataclass
class ItemContext:
    """Staged items and master data, each loaded on first use."""

    spark: SparkSession
    data_dir: str
    params: ItemParams = field(default_factory=ItemParams)
    staged: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, **params) -> ItemContext:
        return cls(spark, data_dir, ItemParams(**params))

    @cached_property
    def s(self) -> DataFrame:
        """S with its date columns typed as decided (one small aggregate decides)."""
        return self.staged if self.staged is not None else staged_items(self.spark, self.data_dir)

    @cached_property
    def st(self) -> DataFrame:
        """S before date typing: equal to S on every column but the two date columns,
        which stay cleaned text. Checks that do not read dates use it and so
        skip the typing decision."""
        if self.staged is not None:
            return self.staged
        raw = read_table(self.spark, self.data_dir, "item_staging")
        return stage_frame(raw, type_dates=False).frame

    @cached_property
    def sc(self) -> DataFrame:
        """Cleaned rows before repeats are removed (and before date typing).

        Removing exact repeats never changes the set of distinct values of any
        projection, so checks whose result depends only on distinct values
        (distinct counts, distinct ids, counts of distinct ids per group) use
        this: they skip the all-column shuffle, and the scan reads only the
        columns they touch.
        """
        if self.staged is not None:
            return self.staged
        raw = read_table(self.spark, self.data_dir, "item_staging")
        return stage_frame(raw, dedup=False, type_dates=False).frame

    def materialized(self, typed: bool = False) -> ItemContext:
        """A context whose S is computed once and checkpointed.

        For jobs that read S in several branches of one plan: branches prune
        different columns, so Spark cannot share S between them, and without
        this each branch would clean and deduplicate the staging table again.
        With ``typed`` the date columns are typed as decided; otherwise they
        stay text and date checks parse them.
        """
        from stagewise.workspace import cut_lineage

        return ItemContext(self.spark, self.data_dir, self.params, staged=cut_lineage(self.s if typed else self.st))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def master_items(self) -> DataFrame:
        return self.table("master_items")

    @cached_property
    def master_revisions(self) -> DataFrame:
        return self.table("master_revisions")

    @cached_property
    def alt_ids(self) -> DataFrame:
        return self.table("alt_ids")

    @cached_property
    def uom_domain(self) -> DataFrame:
        return V.build_domain(
            self.table("unit_values"), self.table("unit_symbols"), self.params.unit_list, self.params.unit_marker
        )


# --- profile of S -------------------------------------------------------


def staged_row_count(ctx: ItemContext) -> DataFrame:
    """Number of staged rows."""
    return V.row_count(ctx.st, "cnt")


def distinct_item_count(ctx: ItemContext) -> DataFrame:
    """Number of distinct staged item ids."""
    return V.distinct_count(ctx.sc, "TC_ID", "cnt")


def sample_staged_rows(ctx: ItemContext, order_by: list[str] | None = None) -> DataFrame:
    """A small sample of staged rows (all columns).

    Without an ordering, any rows of S will do, so a bounded head of the
    cleaned rows is deduplicated instead of the whole table; the date columns
    are then typed as S types them.
    """
    if order_by or ctx.staged is not None:
        return V.sample_rows(ctx.s, ctx.params.sample_size, order_by)
    from stagewise.operators.cleaning import apply_date_decisions, decide_dates

    cleaned = ctx.sc
    decisions = decide_dates(cleaned)
    return V.sample_distinct_rows(cleaned, ctx.params.sample_size, lambda d: apply_date_decisions(d, decisions))


def null_counts(ctx: ItemContext, columns: tuple[str, ...] | None = None) -> DataFrame:
    """NULL values per staged column, zeros included."""
    return V.null_counts(ctx.st, columns)


def revision_value_counts(ctx: ItemContext) -> DataFrame:
    """Staged rows per revision value, the NULL group included."""
    return V.value_counts(ctx.st, "REVISION", "revision", "cnt")


def status_value_counts(ctx: ItemContext, columns: tuple[str, ...] = STATUS_COLUMNS) -> DataFrame:
    """Staged rows per item status and per revision status value."""
    return V.multi_value_counts(ctx.st, columns, "value", "count")


def date_decades(ctx: ItemContext, columns: tuple[str, ...] = DATE_DECADE_COLUMNS) -> DataFrame:
    """Staged rows per decade of the creation and release dates (unreadable or NULL: 0s)."""
    return V.decade_histogram(ctx.st, columns)


# --- identifiers ----------------------------------------------------------


def items_staged_twice(ctx: ItemContext) -> DataFrame:
    """Every staged row whose item and revision, ignoring case, occur more than once, with the group size."""
    return V.duplicate_keys(ctx.s, ["TC_ID", "REVISION"], ignore_case=True, count_alias="cnt")


def item_suffix_counts(ctx: ItemContext) -> DataFrame:
    """Staged rows per item id suffix (from the first colon), None when there is none."""
    return V.pattern_counts(ctx.st, "TC_ID", "suffix")


def items_double_suffix(ctx: ItemContext) -> DataFrame:
    """Distinct item ids with two or more colons."""
    return V.like_violations(ctx.sc, "TC_ID", "%:%:%", alias="tc_id")


def items_missing_p_suffix(ctx: ItemContext) -> DataFrame:
    """Distinct item ids that do not end in a P suffix after a colon."""
    return V.like_violations(ctx.sc, "TC_ID", "%:%P", negate=True, alias="tc_id")


def items_multi_revision(ctx: ItemContext) -> DataFrame:
    """Items with several distinct revisions, with every revision listed in order."""
    return V.multi_valued(ctx.st, "TC_ID", "REVISION", "tc_id", "rev_count", "revision_list")


def revisions_same_creation_date(ctx: ItemContext) -> DataFrame:
    """Items whose different revisions share one creation date."""
    return V.tied_versions(
        ctx.s, "TC_ID", "REV_CREATION_DATE", "REVISION",
        ("tc_id", "rev_creation_date", "cnt_revs_same_date", "revisions_samedate"),
    )


def null_revision_rows(ctx: ItemContext) -> DataFrame:
    """Staged rows without a revision."""
    return V.null_rows(ctx.st, "REVISION", ["TC_ID"])


def null_name_rows(ctx: ItemContext) -> DataFrame:
    """Staged rows without an item name."""
    return V.null_rows(ctx.st, "NAME", ["TC_ID"])


def items_many_alt_ids(ctx: ItemContext) -> DataFrame:
    """Items (upper-cased id) carrying more than one alternate id."""
    return V.dependency_violations(ctx.sc, "TC_ID", "ALTERNATEID", "tc_id", "cnt")


def alt_ids_many_items(ctx: ItemContext) -> DataFrame:
    """Alternate ids (upper-cased) staged on more than one item."""
    return V.dependency_violations(ctx.sc, "ALTERNATEID", "TC_ID", "alternateid", "cnt", skip_null=True)


# --- text quality ---------------------------------------------------------


def length_violations(ctx: ItemContext, checks: tuple = LENGTH_CHECKS) -> DataFrame:
    """Values longer than the target system allows, per id, name and description limit."""
    return V.length_violations(ctx.st, checks, "TC_ID")


def pattern_violations(ctx: ItemContext, checks: tuple = PATTERN_CHECKS) -> DataFrame:
    """Ids and descriptions with spaces, misplaced spaces, special characters, colons or pipes."""
    return V.regex_violations(ctx.st, checks, "TC_ID")


def non_ascii_names(ctx: ItemContext, columns: tuple[str, ...] = NON_ASCII_COLUMNS) -> DataFrame:
    """Names with non-ASCII characters or backslashes, and their escaped ASCII form."""
    return V.non_ascii(ctx.st, columns, "TC_ID")


def control_char_rows(ctx: ItemContext) -> DataFrame:
    """Rows whose name or description has control characters, with a repaired description."""
    return V.control_chars(ctx.st, CONTROL_COLUMNS, "DESCRIPTION", "TC_ID")


# --- domains and groups ---------------------------------------------------


def uom_domain(ctx: ItemContext) -> DataFrame:
    """Allowed (unit code, unit symbol) pairs from the unit value list and the known units."""
    return ctx.uom_domain


def invalid_uom_symbols(ctx: ItemContext) -> DataFrame:
    """Units of measure that are not an allowed symbol, with how many items use each."""
    return V.invalid_values(ctx.sc, "UOM", ctx.uom_domain, "symbol", "TC_ID", "given_uom", "cnt")


def invalid_uom_codes(ctx: ItemContext) -> DataFrame:
    """Units of measure that are not an allowed code, with how many items use each."""
    return V.invalid_values(ctx.sc, "UOM", ctx.uom_domain, "code", "TC_ID", "given_uom", "cnt")


def owning_group_counts(ctx: ItemContext) -> DataFrame:
    """Staged rows per owning group, with the group's site, unit, parent and ERP."""
    out = V.enriched_counts(
        ctx.st, "OWNINGGROUP", ctx.table("owning_groups"), "group_name",
        ["primary_site", "business_unit", "parent_name", "erps"], "grp", "cnt",
    )
    return out.select("primary_site", "business_unit", "parent_name", "grp", "erps", "cnt")


# Row-level issue checks in order; each tests a staged row joined with the allowed unit symbol ``__sym``.
ROW_ISSUES = {
    "null_tc_id": lambda: F.col("TC_ID").isNull(),
    "null_revision": lambda: F.col("REVISION").isNull(),
    "null_name": lambda: F.col("NAME").isNull(),
    "long_tc_id": lambda: F.length("TC_ID") > 32,
    "long_alternateid": lambda: F.length("ALTERNATEID") > 32,
    "control_chars": lambda: F.col("DESCRIPTION").rlike(CONTROL) | F.col("NAME").rlike(CONTROL),
    "invalid_uom": lambda: F.col("__sym").isNull(),
}


def _with_symbols(ctx: ItemContext, s: DataFrame) -> DataFrame:
    symbols = ctx.uom_domain.select(F.col("symbol").alias("__sym")).distinct()
    return s.join(symbols, s["UOM"] == symbols["__sym"], "left")


def batch_issue_counts(ctx: ItemContext) -> DataFrame:
    """Per load batch, how many staged rows fail each row-level issue check.

    One pass over S with conditional counts, aggregated map-side per batch;
    the unit domain (a short reference list) is joined first to flag rows.
    """
    return _with_symbols(ctx, ctx.st).groupBy(F.col("LOAD_ID").alias("load_id")).agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count_if(test()).alias(name) for name, test in ROW_ISSUES.items()]
    )


def items_with_issues(ctx: ItemContext) -> DataFrame:
    """Every staged row with ``issues``: the row-level checks it fails, comma-joined, NULL if none."""
    failed = F.concat_ws(",", *[F.when(test(), F.lit(name)) for name, test in ROW_ISSUES.items()])
    return _with_symbols(ctx, ctx.s).select(*ctx.s.columns, F.nullif(failed, F.lit("")).alias("issues"))


def item_fates(ctx: ItemContext) -> DataFrame:
    """Every staged row with what a load does with it, ``fate``: the first that fits of ``held`` (it has
    issues), ``placeholder`` (its id stands for no item), ``existing`` (the warehouse holds the item) and ``new``."""
    known = ctx.master_items.select(F.upper("tc_id").alias("__known")).distinct()
    no_item = {PLACEHOLDER_ID, *map(str.upper, PROFILE_NA_WORDS)}
    fate = (
        F.when(F.col("issues").isNotNull(), "held")
        .when(F.upper("TC_ID").isin(*no_item), "placeholder")
        .when(F.col("__known").isNotNull(), "existing")
        .otherwise("new")
    )
    rows = items_with_issues(ctx)
    return rows.join(known, rows["TC_ID"] == known["__known"], "left").withColumn("fate", fate).drop("__known")


def latest_rows(rows: DataFrame, columns: Sequence[str], *group: Column) -> DataFrame:
    """Of each ``group`` of staged rows the one staged last, with ``columns``.

    Ties go to the greatest load, file, sheet and line, then the remaining columns. That order is
    total, so the result doesn't depend on the order of rows, and the greatest row of each group
    is found before the shuffle.
    """
    order = ["STAGED_AT", "LOAD_ID", "SOURCE_FILE", "SHEET", "SRC_ROW"]
    order += [c for c in columns if c not in order]
    last = rows.groupBy(*[g.alias(f"g{i}") for i, g in enumerate(group)]).agg(F.max(F.struct(*order)).alias("last"))
    return last.select(*[F.col(f"last.{c}") for c in columns])


def current_new_items(ctx: ItemContext) -> DataFrame:
    """Staged rows of items the warehouse doesn't hold yet: the current one per item and revision."""
    new = item_fates(ctx).where("fate = 'new'")
    return latest_rows(new, ctx.s.columns, F.col("TC_ID"), F.upper("REVISION"))


def load_accounts(ctx: ItemContext, raw: DataFrame, current: DataFrame) -> DataFrame:
    """Per load batch, how many of its ``raw`` rows had which fate; ``current`` are the new items' rows taken.

    Each count is taken on its own and all are summed by batch, so no join loses a batch without id.
    """
    names = ("raw", "staged", "held", "placeholder", "existing", "new", "taken")

    def counted(rows: DataFrame, **counts: Column) -> DataFrame:
        return rows.groupBy("LOAD_ID").agg(*[counts.get(n, F.lit(0)).cast("bigint").alias(n) for n in names])

    every = F.count(F.lit(1))
    fates = {fate: F.count_if(F.col("fate") == fate) for fate in ("held", "placeholder", "existing", "new")}
    parts = counted(raw, raw=every).unionByName(counted(item_fates(ctx), staged=every, **fates)).unionByName(counted(current, taken=every))
    total = parts.groupBy(F.col("LOAD_ID").alias("load_id")).agg(*[F.sum(n).alias(n) for n in names])
    return total.select(
        "load_id", F.col("raw").alias("raw_rows"), (F.col("raw") - F.col("staged")).alias("repeated_rows"), F.col("held").alias("held_rows"),
        F.col("placeholder").alias("placeholder_rows"), F.col("existing").alias("existing_rows"),
        (F.col("new") - F.col("taken")).alias("older_rows"), F.col("taken").alias("new_rows"),
    )


def verify_item_load(ctx: ItemContext) -> DataFrame:
    """Whether the chosen site holds each item that was ready to load: ``(tc_id, outcome, missing_revisions, changed_columns)``.

    ``missing``: the site has no copy; ``incomplete``: a staged revision is stored for no copy;
    ``different``: a value of the item's newest row differs from some copy; else ``loaded``.
    """
    ready = item_fates(ctx).where("fate IN ('existing', 'new')")
    copies = ctx.master_items.where(F.col("site") == ctx.params.site)
    newest = latest_rows(ready, ctx.s.columns, F.col("TC_ID"))
    stored = copies.join(ctx.master_revisions, "item_key").select(F.upper("tc_id").alias("tc_id"), F.upper("revision").alias("rev")).distinct()
    staged = ready.select(F.col("TC_ID").alias("tc_id"), F.upper("REVISION").alias("rev")).distinct()
    lacking = staged.join(stored, ["tc_id", "rev"], "left_anti").groupBy("tc_id")
    missing = lacking.agg(F.array_join(F.array_sort(F.collect_list("rev")), ",").alias("missing_revisions"))
    found = newest.select(F.col("TC_ID").alias("tc_id")).join(missing, "tc_id", "left").join(M.changed_columns(newest, copies), "tc_id", "left")
    outcome = (
        F.when(F.col("changed_columns").isNull(), "missing")
        .when(F.col("missing_revisions").isNotNull(), "incomplete")
        .when(F.col("changed_columns") != "", "different")
        .otherwise("loaded")
    )
    return found.select("tc_id", outcome.alias("outcome"), "missing_revisions", F.nullif("changed_columns", F.lit("")).alias("changed_columns"))


# --- reconciliation -------------------------------------------------------


def items_in_warehouse(ctx: ItemContext) -> DataFrame:
    """Staged items already in the warehouse master, one row per stored copy."""
    return M.existing_records(ctx.st, ctx.master_items, "TC_ID", "tc_id", "tc_id", {"tc_id": "master_tc_id"})


def items_at_site_unowned(ctx: ItemContext) -> DataFrame:
    """Pairs of staged rows and master copies held and owned at the chosen site."""
    m = ctx.master_items
    return M.count_existing(ctx.st, m, (F.col("site") == ctx.params.site) & F.col("owning_site").isNull(), alias="count")


def alt_ids_in_use(ctx: ItemContext) -> DataFrame:
    """Staged alternate ids already registered, with the item holding each."""
    return M.alt_ids_in_use(ctx.st, ctx.alt_ids)


def alt_id_conflicts(ctx: ItemContext) -> DataFrame:
    """Staged items whose registered alternate id differs from the staged one."""
    return M.xref_conflicts(ctx.st, ctx.alt_ids)


def revision_changes(ctx: ItemContext) -> DataFrame:
    """Each staged revision of an existing item paired with every stored revision that differs, with a loader line."""
    return M.version_changes(ctx.st, ctx.master_items, ctx.master_revisions)


def existing_multi_revision(ctx: ItemContext) -> DataFrame:
    """Existing items whose staged rows joined to stored revisions give more than one row."""
    return M.existing_multi_version(ctx.st, ctx.master_items, ctx.master_revisions)


def status_changes(ctx: ItemContext) -> DataFrame:
    """Existing items whose staged status differs from the stored one, with a loader line."""
    return M.status_changes(ctx.st, ctx.master_items)


def name_changes(ctx: ItemContext) -> DataFrame:
    """Existing items whose staged name differs beyond case and punctuation, with a loader line."""
    t = M.text_changes(ctx.st, ctx.master_items, "NAME", "name")
    return t.select(
        M.change_records(t, ["master_tc_id", "new", F.lit("IGNORE")]).alias("inp"),
        "tc_id",
        F.col("current").alias("name_current"),
        F.length("current").alias("name_current_length"),
        F.col("new").alias("name_new"),
        F.length("new").alias("name_new_length"),
    )


def description_changes(ctx: ItemContext) -> DataFrame:
    """Existing items whose staged description differs beyond case and punctuation, with a loader line."""
    t = M.text_changes(ctx.st, ctx.master_items, "DESCRIPTION", "description")
    return t.select(
        M.change_records(t, ["master_tc_id", F.lit("IGNORE"), "new"]).alias("inp"),
        "tc_id",
        F.col("current").alias("description_current"),
        F.col("new").alias("description_new"),
    )


def type_changes(ctx: ItemContext) -> DataFrame:
    """Existing items whose engineering type differs from the stored item type."""
    return M.attribute_changes(ctx.st, ctx.master_items, "ENGINEERING_TYPE", "item_type", ("type_current", "type_new"))


def uom_changes(ctx: ItemContext) -> DataFrame:
    """Existing items whose unit of measure differs from the stored unit."""
    return M.attribute_changes(
        ctx.st, ctx.master_items, "UOM", "uom", ("uom_current", "uom_new"), skip_null_old=True
    )


def items_known_by_other_id(ctx: ItemContext) -> DataFrame:
    """Staged items that look new but have the name and description of a warehouse item with another id."""
    return M.known_by_other_id(ctx.st, ctx.master_items, {"NAME": "name", "DESCRIPTION": "description"})


def site_copy_conflicts(ctx: ItemContext) -> DataFrame:
    """Warehouse items whose copies at different sites disagree in a column, with each value held."""
    compared = {c: normalized_text(c) for c in ("name", "description")} | {"item_status": F.upper("item_status")}
    return M.copy_conflicts(ctx.master_items, compared | {c: F.col(c) for c in ("uom", "item_type")})


def change_records(ctx: ItemContext) -> DataFrame:
    """All loader lines of revision, status, name and description changes: ``(kind, tc_id, inp)``."""
    revisions = revision_changes(ctx).select(F.lit("revision").alias("kind"), "tc_id", "inp")
    return revisions.unionByName(M.attribute_change_lines(ctx.st, ctx.master_items))
