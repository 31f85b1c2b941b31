"""Rule packs: failures are logged without stopping; pack files; loader files.

Rules, SQL and rows here are made up for the test; one rule is broken on purpose.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stagewise.plans.packs import Rule, findings_sink, parse_pack_file, run_pack, sql_rules, summarize_pack
from stagewise.sinks.loader import write_loader_input
from stagewise.sinks.tables import write_table


class Ctx:
    def __init__(self, spark, df):
        self.spark = spark
        self.df = df


def test_broken_rule_is_logged_and_the_rest_run(spark):
    df = spark.createDataFrame([("a",), ("b",)], "x string")
    rules = [
        Rule("first", "INFO", lambda c: c.df),
        Rule("broken", "ISSUE", lambda c: c.df.select("missing_column")),
        Rule("third", "INFO", lambda c: c.df.agg(F.count("*").alias("n")), "count", None, "n"),
    ]
    clock = lambda: dt.datetime(2026, 1, 2, 3, 4, 5)
    run = run_pack(spark, rules, Ctx(spark, df), "item_stage", clock=clock)
    log = {r.sql_name: r for r in run.log.collect()}
    assert [log[n].seq for n in ("first", "broken", "third")] == [1, 2, 3]
    assert log["first"].result == 2 and log["broken"].result is None and log["third"].result == 1
    assert log["first"].table_name == "ITEM_STAGE" and log["first"].run_date == clock()
    summary = summarize_pack(rules[:1] + rules[2:], Ctx(spark, df)).collect()
    assert [(r.rule, r.grp, r["count"]) for r in summary] == [("third", None, 2)]


def test_repeated_rule_names_rejected(spark):
    rules = [Rule("a", "INFO", lambda c: None), Rule("a", "INFO", lambda c: None)]
    with pytest.raises(ValueError):
        run_pack(spark, rules, None, "t")


def test_pack_file_and_bound_parameters(spark):
    text = "-- INFO rows\nSELECT count(*) AS n FROM IDENTIFIER(:table);\n-- ISSUE big\nSELECT * FROM IDENTIFIER(:table)\nWHERE x > :limit;\n"
    pack = parse_pack_file(text)
    assert [t for t, _ in pack] == ["INFO rows", "ISSUE big"]
    spark.createDataFrame([(1,), (5,)], "x int").createOrReplaceTempView("pack_test_table")
    rules = sql_rules(pack, {"table": "pack_test_table", "limit": 2})
    run = run_pack(spark, rules, Ctx(spark, None), "pack_test_table")
    assert [o.rows for o in run.outcomes] == [1, 1]
    assert [r.severity for r in rules] == ["INFO", "ISSUE"]
    with pytest.raises(ValueError):
        parse_pack_file("-- a\nSELECT 1;\n-- a\nSELECT 2;\n")


def test_loader_file_header_crlf_and_empty(spark, scratch):
    folder = os.path.join(scratch, "loader")
    df = spark.createDataFrame([("A|1",), ("B|2",)], "inp string").repartition(2)
    name, n = write_loader_input(df, folder, "status_changes")
    assert (name, n) == ("status_changes_2.txt", 2)
    parts = sorted(os.listdir(os.path.join(folder, name)))
    data = b"".join(open(os.path.join(folder, name, p), "rb").read() for p in parts if not p.startswith((".", "_")))
    assert data.startswith(b"INPUT\r\n") and sorted(data.split(b"\r\n")[1:-1]) == [b"A|1", b"B|2"]
    assert write_loader_input(df.where("false"), folder, "name_changes") is None
    assert not any(p.startswith("name_changes") or p.startswith("_writing") for p in os.listdir(folder))


def test_fused_counts_match_and_fall_back(spark):
    df = spark.createDataFrame([("a",), (None,), ("bb",)], "x string")
    rules = [
        Rule("nulls", "INFO", lambda c: c.df.where("x IS NULL"), row_test=lambda c: F.col("x").isNull()),
        Rule("long", "INFO", lambda c: c.df.where("length(x) > 1"), row_test=lambda c: F.length("x") > 1),
        Rule("plain", "INFO", lambda c: c.df),
    ]
    run = run_pack(spark, rules, Ctx(spark, df), "t", fuse_over=lambda c: c.df)
    assert [o.rows for o in run.outcomes] == [1, 1, 3]
    broken = [Rule("bad", "INFO", lambda c: c.df.select("nope"), row_test=lambda c: F.col("nope").isNull())] + rules
    run = run_pack(spark, broken, Ctx(spark, df), "t", fuse_over=lambda c: c.df)
    assert [o.rows for o in run.outcomes] == [None, 1, 1, 3]


def test_summary_scalar_fusion_matches_separate_rules(spark):
    df = spark.createDataFrame([("a", None), ("b", "x"), ("b", None)], "k string, v string")
    rules = [
        Rule("rows", "INFO", lambda c: c.df.agg(F.count("*").alias("n")), "count", None, "n",
             scalar=lambda c: F.count(F.lit(1))),
        Rule("nulls", "INFO", lambda c: c.df.agg(F.count_if(F.col("v").isNull()).alias("n")), "count", None, "n",
             scalar=lambda c: F.count_if(F.col("v").isNull())),
        Rule("per_k", "INFO", lambda c: c.df.groupBy("k").agg(F.count("*").alias("n")), "count", "k", "n"),
    ]
    ctx = Ctx(spark, df)
    fused = sorted(map(tuple, summarize_pack(rules, ctx, scalar_over=lambda c: c.df).collect()), key=str)
    plain = sorted(map(tuple, summarize_pack(rules, ctx).collect()), key=str)
    assert fused == plain == sorted([("rows", None, 3), ("nulls", None, 2), ("per_k", "a", 1), ("per_k", "b", 2)], key=str)


def test_bare_comment_line_keeps_the_statement():
    [(_, sql)] = parse_pack_file("-- Row count\n--\nSELECT count(*) AS n\nFROM t;\n")
    assert "SELECT count(*) AS n" in sql and "FROM t" in sql


def test_tables_and_findings_are_written_compactly(spark, tmp_path):
    rows = spark.range(5).toDF("n").coalesce(1)
    write_table(rows, "compact_rows", path=str(tmp_path / "table"))
    findings_sink(str(tmp_path))(Rule("numbers", "INFO", lambda ctx: rows), rows)
    for folder in ("table", "numbers - Rows 5"):
        (file,) = (tmp_path / folder).glob("*.parquet")
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
    assert spark.table("compact_rows").count() == 5
