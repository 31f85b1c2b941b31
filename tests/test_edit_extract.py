"""Editing a staged table, and extracts over several sources.

Rows and sources are made up for the test; one source fails on purpose.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stagewise.operators import edit
from stagewise.sinks.tables import save_new_version
from stagewise.sources.extract import Source, extract_sources, table_slices


def test_update_and_preview(spark):
    df = spark.createDataFrame([("a", "Obsolete"), (None, "Obsolete"), ("c", None), ("d", "obsolete")], "TC_ID string, ITEM_STATUS string")
    change = {"TC_ID": "concat(coalesce(TC_ID, ''), '-DEMO')", "ITEM_STATUS": "TC_ID"}
    result = edit.update_rows(df, change, "ITEM_STATUS = 'Obsolete'")
    rows = sorted((tuple(r) for r in result.frame.collect()), key=str)
    assert rows == sorted([("a-DEMO", "a"), ("-DEMO", None), ("c", None), ("d", "obsolete")], key=str)
    assert result.matched == 2
    preview = edit.preview_update(df, {"TC_ID": change["TC_ID"]}, "ITEM_STATUS = 'Obsolete'").collect()
    assert sorted((r.TC_ID_OLD, r.TC_ID_NEW) for r in preview if r.TC_ID_OLD) == [("a", "a-DEMO")]


def test_new_version_leaves_old(spark):
    df = spark.createDataFrame([(1,)], "x int")
    a = save_new_version(df, "edit_test")
    b = save_new_version(df.withColumn("x", F.lit(2)), "edit_test")
    assert a != b and spark.table(a).first()[0] == 1 and spark.table(b).first()[0] == 2


def test_extract_skips_unknown_and_failed_and_fails_over(spark, scratch):
    base = spark.createDataFrame([("s1", 1), ("s2", 2)], "site string, v int")
    sources = table_slices(base, "site")

    def broken(spark_, q):
        raise RuntimeError("database is read-only")

    sources["standby"] = Source("standby", broken)
    sources["bad"] = Source("bad", lambda s, q: s.sql("SELECT no_such_column FROM range(1)"))
    out, report = extract_sources(
        spark, "SELECT * FROM {source}", sources, os.path.join(scratch, "ex"),
        wanted=["s1", "nope", "standby", "bad"], failover={"standby": "s2"},
    )
    assert sorted((r.site, r.v, r.source) for r in out.collect()) == [("s1", 1, "s1"), ("s2", 2, "s2")]
    assert "nope" in report.skipped and "bad" in report.failed and report.failed_over == {"standby": "s2"}
    with pytest.raises(RuntimeError):
        extract_sources(spark, "SELECT * FROM {source}", sources, os.path.join(scratch, "ex2"), wanted=["bad"])


def test_bulk_loader_workbooks_and_to_text(spark, scratch):
    from stagewise.operators.cleaning import to_text
    from stagewise.sinks.loader import write_loader_inputs

    df = spark.createDataFrame([(1, "a"), (2, "")], "n int, s string")
    assert [tuple(r) for r in to_text(df).orderBy("n").collect()] == [("1", "a"), ("2", None)]
    folder = os.path.join(scratch, "bulk")
    written = write_loader_inputs({"wide": df, "empty": df.where("false"), "one": df.select("s")}, folder)
    names = {w[0]: w for w in written}
    assert names["wide"][2] == 2 and names["wide"][1].endswith("wide_2") and "empty" not in names
    assert names["one"][1].endswith("one_2.txt")


def test_replacing_a_table_keeps_the_old_files(spark):
    from stagewise.sinks.tables import write_table

    name = write_table(spark.createDataFrame([(1,)], "x int"), "replace_test")
    first = spark.table(name).inputFiles()
    write_table(spark.createDataFrame([(2,)], "x int"), "replace_test")
    assert [r[0] for r in spark.table(name).collect()] == [2]
    assert all(os.path.exists(f.replace("file:", "")) for f in first)
    spark.sql("CREATE TABLE managed_replace_test (x INT) USING parquet")
    with pytest.raises(ValueError):
        write_table(spark.createDataFrame([(3,)], "x int"), "managed_replace_test")


def test_read_batch_matches_cleaned_ids(spark):
    from stagewise.sources.tables import read_batch

    rows = [(" l000-00001 ", 1), ("L000-00001", 2), ("L000-00002", 3), (None, 4)]
    df = spark.createDataFrame(rows, "load_id string, n int")
    assert sorted(r.n for r in read_batch(df, "l000-00001\t").collect()) == [1, 2]
    assert [r.n for r in read_batch(df, "L000-00001", exact=True).collect()] == [2]


def test_unknown_fallback_is_reported_and_repeated_names_count_once(spark, scratch):
    sources = table_slices(spark.createDataFrame([("s1", 1)], "site string, v int"), "site")

    def broken(spark_, q):
        raise RuntimeError("database is read-only")

    sources["standby"] = Source("standby", broken)
    out, report = extract_sources(
        spark, "SELECT * FROM {source}", sources, os.path.join(scratch, "ex3"),
        wanted=["s1", "s1", "standby"], failover={"standby": "nowhere"},
    )
    assert out.count() == 1
    assert "nowhere" in report.failed["standby"]
