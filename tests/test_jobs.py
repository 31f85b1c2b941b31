"""Jobs over a corrected table, and the audit log of the whole item pack."""

from __future__ import annotations

import datetime as dt

from stagewise.operators import edit
from stagewise.plans import jobs
from stagewise.plans.staging import stage_item_table


def test_a_correction_reaches_the_checks(spark, odd):
    staged = stage_item_table(spark, odd, "correct_me").frame
    before = jobs.null_name_rows(spark, odd, staged="correct_me").count()
    fixed = edit.update_rows(staged, {"NAME": "'UNKNOWN'"}, "NAME IS NULL")
    edit.save_update(fixed, "correct_me").frame.createOrReplaceTempView("corrected")
    assert before > 0 and jobs.null_name_rows(spark, odd, staged="corrected").count() == 0
    counts = {r.rule: r.rows for r in jobs.sql_pack_counts(spark, odd, staged="corrected").collect()}
    assert counts["ISSUE items without a name"] == 0 and counts["Units in use"] > 0


def test_pack_log_agrees_with_the_single_checks(spark, odd):
    at = dt.datetime(2026, 1, 2, 3, 4, 5)
    log = jobs.pack_run_log(spark, odd, clock=lambda: at).collect()
    results = {r.sql_name: r.result for r in log}
    assert len(log) == len(results) == 54 and sorted(r.seq for r in log) == list(range(1, 55))
    assert {r.run_date for r in log} == {at} and None not in results.values()
    for name in ("staged_row_count", "null_name_rows", "items_multi_revision", "alt_id_conflicts", "name_changes", "uom_changes"):
        assert results[name] == getattr(jobs, name)(spark, odd).count(), name
    found = {r.rule: r.rows for r in jobs.pack_findings_files(spark, odd).collect()}
    assert found == results
