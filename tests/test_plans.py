"""Plan shape: checks stay in the JVM, never form cartesian products, and push down."""

from __future__ import annotations

import pytest

from stagewise.plans import item_checks as C
from stagewise.plans.item_checks import ItemContext
from stagewise.sources.tables import read_batch, read_table

CHECKS = [
    "items_staged_twice", "items_multi_revision", "length_violations", "pattern_violations", "non_ascii_names",
    "control_char_rows", "invalid_uom_symbols", "owning_group_counts", "items_in_warehouse", "revision_changes",
    "existing_multi_revision", "status_changes", "name_changes", "uom_changes", "batch_issue_counts", "date_decades",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKS)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(C, name)(ItemContext.load(spark, sf001)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_distinct_checks_read_only_their_columns(spark, sf001):
    plan = _plan(C.distinct_item_count(ItemContext.load(spark, sf001)))
    assert "ReadSchema: struct<tc_id:string>" in plan


def test_exact_batch_filter_is_pushed_down(spark, sf001):
    df = read_batch(read_table(spark, sf001, "item_staging"), "L000-00001", exact=True)
    assert "EqualTo(load_id,L000-00001)" in _plan(df)


def test_batch_by_cleaned_id_is_pushed_down(spark, sf001):
    df = read_batch(read_table(spark, sf001, "item_staging"), " l000-00001 ")
    assert "load_id,L000-00001" in _plan(df).replace("[", "").replace("]", "").split("PushedFilters")[1]
