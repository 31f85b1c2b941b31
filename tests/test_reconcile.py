"""Reconciliation on a few rows with expected results written by hand (ids and texts are made up for the test)."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stagewise.operators import reconcile as M


@pytest.fixture(scope="module")
def stage(spark):
    rows = [
        ("A:P", "E1", "B", "ACTIVE", "Bolt, M4", "long", "Part"),
        ("A:P", "E1", "B", "ACTIVE", "Bolt, M4", "long", "Part"),  # the same projected row again
        ("B:P", None, None, None, "Nut", None, None),
        ("C:P", "E9", "A", "Stop", "--", "round", "Tool"),
        (None, "E1", "A", "ACTIVE", "Bolt", "long", "Part"),
    ]
    return spark.createDataFrame(
        rows, "TC_ID string, ALTERNATEID string, REVISION string, ITEM_STATUS string, NAME string, DESCRIPTION string, ENGINEERING_TYPE string"
    )


@pytest.fixture(scope="module")
def master(spark):
    rows = [
        (1, "a:p", "X", "BOLT M4", "short", "Active", "Part", None),
        (2, "A:P", "Y", "Screw", None, "Old", None, "X"),  # a copy at another site
        (3, "b:p", "X", "nut!", "flat", None, None, None),
        (4, "D:P", "X", "Bolt", "long", "Active", "Part", None),
    ]
    return spark.createDataFrame(
        rows, "item_key bigint, tc_id string, site string, name string, description string, item_status string, item_type string, owning_site string"
    )


@pytest.fixture(scope="module")
def revisions(spark):
    return spark.createDataFrame([(1, "A"), (1, "B"), (3, "01")], "item_key bigint, revision string")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_existing_records_pair_every_copy(stage, master):
    found = M.existing_records(stage, master).select("tc_id", "item_key", "master_tc_id")
    assert rows(found) == {("A:P", 1, "a:p"): 2, ("A:P", 2, "A:P"): 2, ("B:P", 3, "b:p"): 1}
    owned = M.count_existing(stage, master, F.col("owning_site").isNull())
    assert rows(owned) == {(3,): 1}


def test_alternate_ids(spark, stage):
    xref = spark.createDataFrame(
        [("e1", "erp", "a:p", None, "x"), ("E2", "erp", "A:p", "g", "x"), ("E5", "erp", "b:p", None, "x")],
        "alt_id string, context string, tc_id string, item_group string, local_site string",
    )
    assert rows(M.alt_ids_in_use(stage, xref)) == {("A:P", "E1", "erp", "a:p", None, "x"): 2, (None, "E1", "erp", "a:p", None, "x"): 1}
    # The comparison is case-sensitive; a staged NULL is no conflict.
    assert rows(M.xref_conflicts(stage, xref)) == {("A:P", "E1", "e1"): 2, ("A:P", "E1", "E2"): 2}


def test_versions(stage, master, revisions):
    assert rows(M.version_changes(stage, master, revisions)) == {("a:p|A|B", "A:P", "A", "B"): 2}
    assert rows(M.existing_multi_version(stage, master, revisions)) == {("A:P", "A", 4): 2, ("A:P", "B", 4): 2}


def test_attributes(stage, master):
    assert rows(M.status_changes(stage, master)) == {("A:P|ACTIVE", "A:P", "Old", "ACTIVE"): 2}
    assert rows(M.text_changes(stage, master, "NAME", "name")) == {("A:P", "A:P", "Screw", "Bolt, M4"): 2}
    assert rows(M.text_changes(stage, master, "DESCRIPTION", "description")) == {("A:P", "a:p", "short", "long"): 2}
    types = M.attribute_changes(stage, master, "ENGINEERING_TYPE", "item_type", ("old", "new"))
    assert rows(types) == {("A:P", None, "Part"): 2}
    assert rows(M.attribute_changes(stage, master, "ENGINEERING_TYPE", "item_type", ("old", "new"), skip_null_old=True)) == {}


def test_change_lines_of_one_join(stage, master):
    assert rows(M.attribute_change_lines(stage, master)) == {
        ("status", "A:P", "A:P|ACTIVE"): 2,
        ("name", "A:P", "A:P|Bolt, M4|IGNORE"): 2,
        ("description", "A:P", "a:p|IGNORE|long"): 2,
    }


def test_subtypes_follow_relation_and_form(spark, stage, master):
    relations = spark.createDataFrame(
        [(1, 10, "master_form"), (1, 11, "other"), (2, 12, "master_form"), (3, 13, "master_form"), (3, 14, "master_form"), (3, 15, "master_form")],
        "item_key bigint, form_key bigint, relation string",
    )
    schema = "form_key bigint, item_type string"
    engineering = spark.createDataFrame([(10, "Part"), (11, "Wrong"), (14, None)], schema)
    other = spark.createDataFrame([(12, "part"), (15, "Tool")], schema)
    # Form 10 agrees, 12 differs in case; 13 has no record and 14 no type, which is no difference from NULL.
    assert rows(M.subtype_changes(stage, master, relations, [engineering, other])) == {("A:P", "part", "Part"): 2, ("B:P", "Tool", None): 1}


def test_known_by_other_id_counts_rows_once(spark, master):
    stage = spark.createDataFrame(
        [("N:P", "bolt", "LONG"), ("N:P", "Bo-lt", "long."), (None, "Bolt", "long"), ("A:P", "Bolt", "long"), ("N:P", "Bolt", None), ("Q:P", "!", "long")],
        "TC_ID string, NAME string, DESCRIPTION string",
    )
    copies = master.unionByName(master.withColumn("site", F.lit("Z")).withColumn("name", F.upper("name")))
    found = M.known_by_other_id(stage, copies, {"NAME": "name", "DESCRIPTION": "description"})
    assert rows(found) == {("N:P", "D:P", 2): 1, (None, "D:P", 1): 1}


def test_copy_conflicts_equal_comparing_all_pairs(spark):
    import random

    rng = random.Random(2)
    held = [(rng.choice("abcd"), rng.choice("XYZ"), rng.choice(["v", "V", "w", "-", None]), rng.choice([None, "X"])) for _ in range(60)]
    held += [("one", "X", "v", None), ("one", "X", "w", None)]  # both at one site
    df = spark.createDataFrame(held, "tc_id string, site string, name string, owning_site string")

    def form(v):
        return v.upper() if v not in (None, "-") else None

    want = Counter()
    for item in {h[0] for h in held}:
        copies = [h for h in held if h[0] == item]
        if any(a[1] != b[1] and form(a[2]) and form(b[2]) and form(a[2]) != form(b[2]) for a in copies for b in copies):
            for v in {c[2] for c in copies} - {None}:
                same = [c for c in copies if c[2] == v]
                want[(item.upper(), "name", v, len(same), sum(c[3] is None for c in same))] = 1
    assert want
    assert rows(M.copy_conflicts(df, {"name": F.upper(F.nullif("name", F.lit("-")))})) == want
