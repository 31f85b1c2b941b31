"""Check operators on small rows built here, including odd values.

All rows are made up for the test; the control characters, backslashes and
non-ASCII letters in them are deliberate.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from stagewise.functions.text import MISPLACED, SPACE, SPECIAL, ascii_escape, id_suffix, normalized_text, repair_control
from stagewise.operators import checks as V


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s"))).first()[0]


def test_ascii_escape(spark):
    assert _one(spark, "aØb", ascii_escape) == "a\\00D8b"
    assert _one(spark, "x\\y", ascii_escape) == "x\\005Cy"
    assert _one(spark, "\U0001F600", ascii_escape) == "\\D83D\\DE00"
    assert _one(spark, None, ascii_escape) is None


def test_control_repair_and_suffix(spark):
    assert _one(spark, "a\r\nb\x85", repair_control) == "a  b "
    assert _one(spark, "AB-1:P\nX", lambda c: id_suffix(c)) == ":P"
    assert _one(spark, "AB-1", lambda c: id_suffix(c)) == "None"
    assert _one(spark, "Ré-sumé!", normalized_text) == "RÉSUMÉ"
    assert _one(spark, "--", normalized_text) is None


def test_pattern_checks(spark):
    rows = [("A :B",), ("A: B",), ("AB ",), ("A B",), ("A/B",), ("A\\B",), ("AB",), (None,)]
    df = spark.createDataFrame(rows, "TC_ID string")
    out = V.regex_violations(df, [("SP", "TC_ID", SPACE), ("MIS", "TC_ID", MISPLACED), ("SPC", "TC_ID", SPECIAL)], "TC_ID")
    got = {(r.check_name, r.value) for r in out.collect()}
    assert ("MIS", "A :B") in got and ("MIS", "A: B") in got and ("MIS", "AB ") in got
    assert ("MIS", "A B") not in got and ("SP", "A B") in got
    assert ("SPC", "A/B") in got and ("SPC", "A\\B") in got
    assert not any(v in (None, "AB") for _, v in got)


def test_multi_valued_keeps_repeats_and_null_group(spark):
    rows = [("X", "B"), ("X", "A"), ("X", "A"), (None, "A"), (None, "B"), ("Y", "A"), ("Y", None)]
    df = spark.createDataFrame(rows, "K string, V string")
    got = {r[0]: (r[1], r[2]) for r in V.multi_valued(df, "K", "V", "k", "n", "lst").collect()}
    assert got == {"X": (2, "A, A, B"), None: (2, "A, B")}


def test_tied_versions_and_dependencies(spark):
    rows = [("X", "d1", "B"), ("X", "d1", "A"), ("X", "d1", "A"), ("X", None, "A"), ("X", None, "C"), ("Y", "d1", "A")]
    df = spark.createDataFrame(rows, "K string, D string, V string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in V.tied_versions(df, "K", "D", "V", ("k", "d", "n", "l")).collect()}
    assert got == {("X", "d1"): (2, "A, B"), ("X", None): (2, "A, C")}
    dep = spark.createDataFrame([("x", "1"), ("X", "2"), (None, "1"), (None, "3"), ("z", None)], "A string, B string")
    out = {r[0]: r[1] for r in V.dependency_violations(dep, "A", "B", "a").collect()}
    assert out == {"X": 2, None: 2}


def test_duplicate_keys_null_parts_group(spark):
    rows = [("a", None, 1), ("A", None, 2), ("b", "r", 3)]
    df = spark.createDataFrame(rows, "TC_ID string, REVISION string, SRC int")
    out = V.duplicate_keys(df, ["TC_ID", "REVISION"]).collect()
    assert sorted((r.SRC, r.cnt) for r in out) == [(1, 2), (2, 2)]


def test_enriched_counts_double_listing(spark):
    s = spark.createDataFrame([("mech",), ("mech",), ("other",), (None,)], "G string")
    dim = spark.createDataFrame([("mech", "ALD"), ("MECH", "BRK")], "group_name string, site string")
    got = sorted(V.enriched_counts(s, "G", dim, "group_name", ["site"], "grp").collect(), key=str)
    assert [(r.site, r.grp, r.cnt) for r in got] == sorted(
        [("ALD", "mech", 4), ("BRK", "mech", 4), (None, "other", 1), (None, None, 1)], key=str
    )


def test_invalid_values_null_is_invalid(spark):
    s = spark.createDataFrame([("EA", "1"), ("EA", "2"), (None, "3"), ("ZZ", None)], "UOM string, TC_ID string")
    dom = spark.createDataFrame([("EA",)], "symbol string")
    got = {r[0]: r[1] for r in V.invalid_values(s, "UOM", dom, "symbol", "TC_ID", "given_uom").collect()}
    assert got == {None: 1, "ZZ": 0}


def test_build_domain(spark):
    values = spark.createDataFrame(
        [("units", 0, "EACH", "ea,ERP"), ("units", 1, "KG", "kg,ERP"), ("units", 2, "MTR", "m,retired"),
         ("units", 3, "ZZ", "ea ERP"), ("units", 4, "X", ",ERP"), ("other", 0, "EA", "ea,ERP"), ("units", 5, "N", None)],
        "list_name string, seq int, code string, description string",
    )
    symbols = spark.createDataFrame([("u0", "EA"), ("u1", "kg"), ("u2", "M")], "unit_ref string, symbol string")
    assert sorted(tuple(r) for r in V.build_domain(values, symbols).collect()) == [("EACH", "EA"), ("KG", "kg")]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from stagewise.plans import item_checks as C
    from stagewise.plans.item_checks import ItemContext

    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            ctx = ItemContext.load(spark, sf001)
            out = {}
            for name in ("items_multi_revision", "owning_group_counts", "revision_changes", "length_violations"):
                out[name] = sorted(map(str, getattr(C, name)(ctx).collect()))
            return out
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert run(3) == run(17)


def test_sample_distinct_rows_grows_past_repeats(spark):
    rows = [(1,)] * 50 + [(i,) for i in range(2, 12)]
    df = spark.createDataFrame(rows, "x int").coalesce(1)
    got = [r[0] for r in V.sample_distinct_rows(df, 5, first_take=10).collect()]
    assert len(got) == 5 and len(set(got)) == 5
    assert sorted(r[0] for r in V.sample_distinct_rows(df, 100).collect()) == list(range(1, 12))


def test_decades_of_text_and_typed_dates(spark):
    rows = [("1987-05-01", "1990-01-01"), ("1987-05-01", None), ("05/02/1989", "2001-01-01"), ("soon", None), (None, "1999-12-31")]
    df = spark.createDataFrame(rows, "A string, B string").selectExpr("A", "CAST(B AS timestamp_ntz) AS B")
    got = {(r["column_name"], r["decade"]): r["count"] for r in V.decade_histogram(df, ["A", "B"]).collect()}
    assert got == {("A", "1980s"): 3, ("A", "0s"): 2, ("B", "1990s"): 2, ("B", "2000s"): 1, ("B", "0s"): 2}
