"""Cleaning, typing and dedup semantics on small rows built here.

All rows are made up for the test, including the deliberately dirty values
(padding, NA words, broken dates).
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagewise.functions.dates import parse_date
from stagewise.functions.text import clean_status, strip, title_case
from stagewise.operators import cleaning as C
from stagewise.plans.staging import stage_frame


def test_headers_normalised_and_collisions_rejected(spark):
    df = spark.createDataFrame([("a", "b")], "` tc id ` string, `Item  Status` string")
    assert C.normalize_headers(df).columns == ["TC_ID", "ITEM__STATUS"]
    bad = spark.createDataFrame([("a", "b")], "`tc id` string, `TC_ID` string")
    with pytest.raises(ValueError):
        C.normalize_headers(bad)


def test_ids_status_and_blanks(spark):
    rows = [(" ab-1:p ", " ab-1:p ", " ab-1:p ", " active ", "  ", "x ")]
    df = spark.createDataFrame(rows, "TC_ID string, WIDTH string, PUID string, ITEM_STATUS string, NAME string, DESCRIPTION string")
    out = C.clean_columns(df).first()
    assert out["TC_ID"] == "AB-1:P" and out["WIDTH"] == "AB-1:P" and out["PUID"] == " ab-1:p "
    assert out["ITEM_STATUS"] == "ACTIVE" and out["NAME"] == "  " and out["DESCRIPTION"] == "x "


@pytest.mark.parametrize(
    "raw,want",
    [(" active ", "ACTIVE"), ("mfg", "MFG"), ("PHASE OUT", "Phase Out"), ("phase-out", "Phase-Out"),
     ("  ", None), ("", None), ("n/a", "N/A"), ("obsolete\t", "Obsolete")],
)
def test_status_cleaning(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(clean_status(F.nullif("s", F.lit("")))).first()[0] == want


# Latin-1 and Latin Extended-A without ß and ŉ: there a letter's title case is its upper case.
LATIN = st.characters(
    whitelist_categories=("Lu", "Ll", "Zs", "Pd", "Nd"), max_codepoint=0x17F, blacklist_characters="ßŉ"
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=LATIN, max_size=12), min_size=30, max_size=60))
def test_title_case_agrees_with_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r[0]: r[1] for r in df.select("i", title_case("s")).collect()}
    assert all(got[i] == v.title() for i, v in enumerate(values))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\r\xa0\u2003ab", max_size=8), min_size=30, max_size=60))
def test_strip_agrees_with_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r[0]: r[1] for r in df.select("i", strip("s")).collect()}
    assert all(got[i] == v.strip() for i, v in enumerate(values))


def test_dates_all_or_nothing(spark):
    good = spark.createDataFrame([("2019-03-04",), (None,), ("03/04/2019",), ("4-Mar-2019",), ("20190304",)], "REV_DATE string")
    typed, decisions = C.coerce_dates(good)
    assert decisions[0].converted and dict(typed.dtypes)["REV_DATE"] == "timestamp_ntz"
    assert {r[0] for r in typed.collect()} == {dt.datetime(2019, 3, 4), None}
    bad = good.union(spark.createDataFrame([("soon",)], "REV_DATE string"))
    typed, decisions = C.coerce_dates(bad)
    assert not decisions[0].converted and decisions[0].example_failure == "soon"
    assert dict(typed.dtypes)["REV_DATE"] == "string"


def test_invalid_calendar_dates_fail(spark):
    df = spark.createDataFrame([("2020-02-30",), ("3/4/2019",), (" 2019-03-04\xa0",)], "s string")
    assert [r[0] for r in df.select(parse_date("s")).collect()] == [None, None, dt.datetime(2019, 3, 4)]


def test_storage_widths(spark):
    df = spark.createDataFrame([("x" * 12, None, None)], "TC_ID string, DESCRIPTION string, PATH_LOCATION string")
    got = {r[0]: (r[1], r[2]) for r in C.storage_types(df).collect()}
    assert got == {"TC_ID": ("VARCHAR", 17), "DESCRIPTION": ("VARCHAR", 555), "PATH_LOCATION": ("VARCHAR", 55)}


def test_dedup_counts_add_up(spark):
    rows = [("L1", " ab-1:p "), ("L1", "AB-1:P"), ("L1", None), ("L1", None), ("L2", "x")]
    staged = stage_frame(spark.createDataFrame(rows, "load_id string, tc_id string"), observe=True)
    kept = staged.frame.count()
    staged.report.collect_counts()
    assert kept == 3
    assert staged.report.rows_read == 5 and staged.report.rows_dropped == 2 and staged.report.rows_kept == 3
