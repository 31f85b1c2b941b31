"""Splitting, sizing and comparing loads, on small rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stagewise.operators import checks, cleaning, edit, versions
from stagewise.plans import jobs
from stagewise.plans.packs import fill_placeholders, parse_pack_file
from stagewise.sinks.tables import write_routed, write_sized_table


def test_routed_tables_equal_their_rows_and_replace_earlier_ones(spark):
    df = spark.range(10).select("id", (F.col("id") % 3 == 0).alias("held"))
    route = F.when(F.col("held"), "held").otherwise("ready")
    targets = {"ready": ("routed_ready", ["id"]), "held": ("routed_held", ["id", "held"])}
    assert write_routed(df, route, targets) == {"ready": 6, "held": 4}
    assert sorted(r.id for r in spark.table("routed_ready").collect()) == [1, 2, 4, 5, 7, 8]
    assert spark.table("routed_held").columns == ["id", "held"]
    assert write_routed(df.where("NOT held"), route, targets) == {"ready": 6, "held": 0}
    assert spark.table("routed_held").count() == 0
    with pytest.raises(Exception, match="no table for route other"):
        write_routed(df, F.lit("other"), targets)
    assert spark.table("routed_ready").count() == 6


def test_sized_table_declares_types_and_refuses_longer_values(spark):
    df = spark.createDataFrame([(1, "é" * 4, "x"), (2, None, "yy ")], "n int, a string, b string")
    name = write_sized_table(df, "Sized", {"a": 4})
    described = edit.describe_values(spark, name)
    assert [tuple(r) for r in described.collect()] == [(1, "N", "int", 2), (2, "A", "varchar(4)", 1), (3, "B", "string", 2)]
    with pytest.raises(Exception, match="(?i)exceed"):
        write_sized_table(df, "Sized", {"a": 3})
    assert {r.a for r in spark.table(name).collect()} == {"é" * 4, None}
    write_sized_table(df.select("b"), "Sized", {"b": 9})
    assert {r.b for r in spark.table(name).collect()} == {"x", "yy "}


@pytest.mark.parametrize("seed", [1, 2])
def test_changed_rows_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [
        (rng.choice(["f", "g", None]), rng.choice(["1", "2", "3", None]), rng.randrange(9), rng.choice(["a", "b", None]), rng.choice(["x", "X", None]), rng.choice(["p", "q", None]))
        for _ in range(70)
    ] + [("single", "1", 1, "a", "x", "p")]
    df = spark.createDataFrame(rows, "f string, b string, t int, id string, rev string, v string")
    want = Counter()
    for file in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == file]
        began = {b: min(r[2] for r in mine if r[1] == b) for b in {r[1] for r in mine}}
        order = sorted(began, key=lambda b: (began[b], b is not None, b or ""))
        if len(order) < 2:
            continue
        new, old = order[-1], order[-2]
        before = [r for r in mine if r[1] == old]
        for r in mine:
            if r[1] == new and r[3:] not in {o[3:] for o in before}:
                known = (r[3], r[4] and r[4].upper()) in {(o[3], o[4] and o[4].upper()) for o in before}
                want[(*r, old, "changed" if known else "new")] += 1
    got = versions.changed_rows(df, ["id", "rev", "v"], [F.col("id"), F.upper("rev").alias("rev")], "f", "b", "t")
    assert Counter(tuple(r) for r in got.collect()) == want


def test_correction_without_match_changes_no_result(spark, sf001):
    got = jobs.recheck_corrected_items(spark, sf001, {"NAME": "'x'"}, "ITEM_STATUS = 'no such status'").collect()
    assert len(got) == 54
    assert all(r.result_before == r.result_after is not None for r in got)


def test_pack_titles_and_placeholders():
    pack = "--\n-- First check \n-- more\nselect '--no title' from {t};\nselect 1 -- Second\n;\n-- only a comment\n"
    assert [t for t, _ in parse_pack_file(pack)] == ["First check", "Second"]
    with pytest.raises(ValueError, match="without"):
        parse_pack_file("select '-- text' from t;")
    with pytest.raises(ValueError, match="repeated"):
        parse_pack_file("--a\nselect 1;\n--a\nselect 2;")
    assert fill_placeholders("from {t} where x rlike 'a{2}'", {"t": "db.items"}) == "from db.items where x rlike 'a{2}'"
    with pytest.raises(ValueError, match="plain name"):
        fill_placeholders("from {t}", {"t": "a; drop table b"})
    with pytest.raises(ValueError, match="unknown"):
        fill_placeholders("from {u}", {"t": "a"})


def test_pattern_and_filter_arguments(spark):
    df = spark.createDataFrame([("AB-12", 1), ("CD-12", 2), ("x", 3), (None, 4)], "id string, n int")
    assert {tuple(r) for r in checks.pattern_counts(df, "id", "digits", "none", pattern="[0-9]+").collect()} == {("12", 2), ("none", 2)}
    assert {tuple(r) for r in edit.distinct_counts(df, ["id"], where="n > 2").collect()} == {("x", 1), (None, 1)}


def test_source_numbers_as_double(spark):
    df = spark.sql("SELECT 1 AS i, 1.5BD AS d, 'x' AS s, DATE'2025-01-02' AS t, true AS b")
    assert dict(cleaning.map_source_types(df, numbers="float").dtypes) == {"i": "double", "d": "double", "s": "string", "t": "timestamp_ntz", "b": "boolean"}
    assert dict(cleaning.map_source_types(df).dtypes)["d"] == "decimal(2,1)"
