"""The item-load rule pack: 54 checks of staged items against master data.

Rules are listed in run order. Checks that test several columns or limits
become one rule per column or limit, named ``<check>:<value>``. Counting
rules (``kind="count"``) form the pack's summary.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from stagewise.functions.text import CONTROL, NON_ASCII
from stagewise.plans import item_checks as C
from stagewise.plans.packs import Rule

ISSUE, INFO = "ISSUE", "INFO"


def _length(label: str, severity: str) -> Rule:
    check = next(c for c in C.LENGTH_CHECKS if c[0] == label)
    return Rule(f"length_violations:{label}", severity, lambda ctx: C.length_violations(ctx, (check,)),
                definition=f"values of {check[1]} longer than {check[2]} characters",
                row_test=lambda ctx: F.length(check[1]) > check[2])


def _pattern(label: str, severity: str) -> Rule:
    check = next(c for c in C.PATTERN_CHECKS if c[0] == label)
    return Rule(f"pattern_violations:{label}", severity, lambda ctx: C.pattern_violations(ctx, (check,)),
                definition=f"values of {check[1]} matching {check[2]}",
                row_test=lambda ctx: F.col(check[1]).rlike(check[2]))


def _non_ascii(column: str) -> Rule:
    return Rule(f"non_ascii_names:{column}", INFO, lambda ctx: C.non_ascii_names(ctx, (column,)),
                definition=f"{column} with non-ASCII characters or backslashes, escaped",
                row_test=lambda ctx: F.col(column).rlike(NON_ASCII))


def _null_rows(name: str, column: str) -> Rule:
    rule = _rule(name, ISSUE)
    return Rule(rule.name, rule.severity, rule.build, definition=rule.definition,
                row_test=lambda ctx: F.col(column).isNull())


def _control_rows() -> Rule:
    rule = _rule("control_char_rows", ISSUE)
    return Rule(rule.name, rule.severity, rule.build, definition=rule.definition,
                row_test=lambda ctx: F.col("DESCRIPTION").rlike(CONTROL) | F.col("NAME").rlike(CONTROL))


def _nulls(column: str) -> Rule:
    return Rule(f"null_counts:{column}", INFO, lambda ctx: C.null_counts(ctx, (column,)), "count", None, "null_count",
                definition=f"number of NULL {column}", scalar=lambda ctx: F.count_if(F.col(column).isNull()))


def _decades(column: str) -> Rule:
    return Rule(f"date_decades:{column}", INFO, lambda ctx: C.date_decades(ctx, (column,)),
                definition=f"rows per decade of {column}")


def _statuses(column: str) -> Rule:
    return Rule(f"status_value_counts:{column}", INFO, lambda ctx: C.status_value_counts(ctx, (column,)), "count",
                "value", "count", definition=f"rows per {column} value")


def _rule(name: str, severity: str, kind: str = "rows", group: str | None = None, count: str | None = None) -> Rule:
    fn = getattr(C, name)
    doc = (fn.__doc__ or name.replace("_", " ")).strip().splitlines()[0]
    return Rule(name, severity, fn, kind, group, count, definition=doc)


def _scalar(rule: Rule, scalar) -> Rule:
    return Rule(rule.name, rule.severity, rule.build, rule.kind, rule.group_col, rule.count_col, rule.definition,
                scalar=scalar)


ITEM_PACK: list[Rule] = [
    _scalar(_rule("staged_row_count", INFO, "count", None, "cnt"), lambda ctx: F.count(F.lit(1))),
    _scalar(_rule("distinct_item_count", INFO, "count", None, "cnt"), lambda ctx: F.count_distinct(F.col("TC_ID"))),
    _rule("sample_staged_rows", INFO),
    _rule("items_staged_twice", INFO),
    _rule("items_in_warehouse", ISSUE),
    _rule("items_at_site_unowned", ISSUE, "count", None, "count"),
    _rule("alt_ids_in_use", ISSUE),
    _rule("alt_id_conflicts", ISSUE),
    _rule("item_suffix_counts", INFO, "count", "suffix", "cnt"),
    _rule("items_double_suffix", INFO),
    _rule("items_missing_p_suffix", INFO),
    _rule("items_multi_revision", ISSUE, "count", "tc_id", "rev_count"),
    _rule("revisions_same_creation_date", ISSUE),
    _null_rows("null_revision_rows", "REVISION"),
    _rule("revision_value_counts", INFO, "count", "revision", "cnt"),
    _length("TC_ID>30", ISSUE),
    _length("TC_ID>32", ISSUE),
    _pattern("TC_ID:SPACE", INFO),
    _pattern("TC_ID:MISPLACED", INFO),
    _pattern("TC_ID:SPECIAL", INFO),
    _rule("items_many_alt_ids", INFO, "count", "tc_id", "cnt"),
    _rule("alt_ids_many_items", INFO, "count", "alternateid", "cnt"),
    _length("ALTERNATEID>32", ISSUE),
    _pattern("ALTERNATEID:SPACE", INFO),
    _pattern("ALTERNATEID:MISPLACED", INFO),
    _pattern("ALTERNATEID:SPECIAL", INFO),
    _pattern("ALTERNATEID:COLON", ISSUE),
    _null_rows("null_name_rows", "NAME"),
    _length("NAME>30", INFO),
    _length("NAME>32", INFO),
    _non_ascii("NAME"),
    _nulls("NAME2"),
    _length("NAME2>30", INFO),
    _non_ascii("NAME2"),
    _nulls("DESCRIPTION"),
    _length("DESCRIPTION>240", INFO),
    _pattern("DESCRIPTION:PIPE", INFO),
    _control_rows(),
    _nulls("REV_RELEASE_DATE"),
    _nulls("REV_CREATION_DATE"),
    _decades("REV_RELEASE_DATE"),
    _decades("REV_CREATION_DATE"),
    _rule("invalid_uom_symbols", ISSUE, "count", "given_uom", "cnt"),
    _rule("invalid_uom_codes", ISSUE, "count", "given_uom", "cnt"),
    _rule("owning_group_counts", INFO, "count", "grp", "cnt"),
    _statuses("ITEM_STATUS"),
    _statuses("REVISION_STATUS"),
    _rule("revision_changes", INFO),
    _rule("existing_multi_revision", INFO),
    _rule("status_changes", INFO),
    _rule("name_changes", INFO),
    _rule("description_changes", INFO),
    _rule("type_changes", INFO),
    _rule("uom_changes", INFO),
]

CHANGE_RULES = ("revision_changes", "status_changes", "name_changes", "description_changes")
