"""Reconciliation of staged rows with master data.

Master keys are upper-cased on the master side only; the staged key is
already clean. Inner joins keep multiplicities: one output row per matching
pair (or triple), repeats included.

Skew: the staged side is first reduced map-side to its distinct projected
values with an occurrence count, so an identifier held by a large share of
staged rows reaches the join as a handful of rows. Repeats are restored
after the join by ``expand_counts``, which splits large counts into blocks and
spreads the blocks over tasks before generating rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.text import normalized_text, pipe_join

# Largest number of rows one generated block of repeats holds.
EXPAND_BLOCK = 1 << 16

N = "__n"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def counted(df: DataFrame, columns: Sequence[str | Column], not_null: Sequence[str] = ()) -> DataFrame:
    """Distinct projected rows with their number of occurrences in ``__n``."""
    src = df
    for c in not_null:
        src = src.where(_c(c).isNotNull())
    cols = [_c(c) if isinstance(c, str) else c for c in columns]
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias(N))


def expand_counts(
    df: DataFrame, count_col: str = N, block: int = EXPAND_BLOCK, spread_partitions: int | None = None
) -> DataFrame:
    """Each row repeated ``count_col`` times; the count column is dropped.

    A count is first cut into blocks of at most ``block`` rows, so no row ever
    builds an array longer than that; rows are then generated block by
    block, streaming. With ``spread_partitions`` the blocks are first dealt
    round-robin over that many tasks, so a hot key's repeats are generated
    by many tasks instead of one.
    """
    n = F.col(count_col)
    blocks = df.withColumn("__b", F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / F.lit(block)).cast("long"))))
    blocks = blocks.withColumn("__len", F.least(F.lit(block).cast("long"), n - F.col("__b") * F.lit(block)))
    if spread_partitions:
        blocks = blocks.repartition(spread_partitions)
    out = blocks.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("__len").cast("int"))))
    return out.drop(count_col, "__b", "__len", "__i")


def _master(master: DataFrame, master_key: str, key_alias: str = "__mkey") -> DataFrame:
    return master.withColumn(key_alias, F.upper(_c(master_key)))


def existing_records(
    stage: DataFrame,
    master: DataFrame,
    key: str = "TC_ID",
    master_key: str = "tc_id",
    key_alias: str = "tc_id",
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Staged keys found in the master, with every master column, one row per pair."""
    rename = rename if rename is not None else {master_key: f"master_{master_key}"}
    s = counted(stage, [_c(key).alias(key_alias)], not_null=[key])
    m = _master(master, master_key)
    j = s.join(m, s[key_alias] == m["__mkey"])
    cols = [s[key_alias]] + [m[c].alias(rename.get(c, c)) for c in master.columns]
    return expand_counts(j.select(*cols, s[N]))


def count_existing(
    stage: DataFrame, master: DataFrame, where: Column, key: str = "TC_ID", master_key: str = "tc_id", alias: str = "count"
) -> DataFrame:
    """Number of (staged row, master row) pairs whose master row passes ``where``."""
    s = counted(stage, [_c(key).alias("__skey")], not_null=[key])
    m = _master(master.where(where), master_key).select("__mkey")
    m = m.groupBy("__mkey").agg(F.count(F.lit(1)).alias("__m"))
    j = s.join(m, s["__skey"] == m["__mkey"])
    return j.agg(F.coalesce(F.sum(F.col(N) * F.col("__m")), F.lit(0)).cast("bigint").alias(alias))


def alt_ids_in_use(
    stage: DataFrame,
    xref: DataFrame,
    key: str = "TC_ID",
    value: str = "ALTERNATEID",
) -> DataFrame:
    """On alternate ids: staged ids already registered, with their holder."""
    s = counted(stage, [_c(key).alias("tc_id"), _c(value).alias("given_altid")], not_null=[value])
    x = xref.select(
        F.upper("alt_id").alias("__akey"),
        F.col("context").alias("cxt"),
        F.col("tc_id").alias("actual_related_item"),
        "item_group",
        "local_site",
    )
    j = s.join(x, s["given_altid"] == x["__akey"])
    return expand_counts(
        j.select("tc_id", "given_altid", "cxt", "actual_related_item", "item_group", "local_site", N)
    )


def xref_conflicts(
    stage: DataFrame, xref: DataFrame, key: str = "TC_ID", value: str = "ALTERNATEID"
) -> DataFrame:
    """Same item, different registered alternate id (case-sensitive; NULLs skipped)."""
    s = counted(stage, [_c(key).alias("tc_id"), _c(value).alias("alternateid")], not_null=[key, value])
    x = xref.where(F.col("alt_id").isNotNull()).select(F.upper("tc_id").alias("__xkey"), F.col("alt_id").alias("current_altid"))
    j = s.join(x, (s["tc_id"] == x["__xkey"]) & (s["alternateid"] != x["current_altid"]))
    return expand_counts(j.select("tc_id", "alternateid", "current_altid", N))


def _stage_master_versions(
    stage: DataFrame, master: DataFrame, versions: DataFrame, stage_cols: Sequence[str], key: str, master_key: str
) -> DataFrame:
    s = counted(stage, [_c(key).alias("tc_id"), *[_c(c) for c in stage_cols]], not_null=[key])
    m = _master(master, master_key).select("__mkey", F.col("item_key").alias("__ik"), F.col(master_key).alias("__mtc"))
    r = versions.select(F.col("item_key").alias("__rik"), F.col("revision").alias("rev_current"))
    return s.join(m, s["tc_id"] == m["__mkey"]).join(r, F.col("__ik") == F.col("__rik"))


def version_changes(
    stage: DataFrame, master: DataFrame, versions: DataFrame, key: str = "TC_ID", version: str = "REVISION", master_key: str = "tc_id"
) -> DataFrame:
    """Each staged version paired with every stored version that differs, with a loader line."""
    t = _stage_master_versions(stage.where(_c(version).isNotNull()), master, versions, [version], key, master_key)
    t = t.where(F.col("rev_current") != _c(version))
    return expand_counts(
        t.select(
            pipe_join("__mtc", "rev_current", _c(version)).alias("inp"),
            "tc_id",
            "rev_current",
            _c(version).alias("rev_new"),
            N,
        )
    )


def existing_multi_version(
    stage: DataFrame, master: DataFrame, versions: DataFrame, key: str = "TC_ID", master_key: str = "tc_id"
) -> DataFrame:
    """Joined (staged row, copy, stored version) triples of keys with more than one.

    ``cnt`` counts triples per staged key. After pre-aggregation each key has
    only (copies x stored versions) rows, so the per-key window is small.
    """
    t = _stage_master_versions(stage, master, versions, [], key, master_key)
    t = t.withColumn("cnt", F.sum(N).over(Window.partitionBy("tc_id")).cast("bigint")).where(F.col("cnt") > 1)
    return expand_counts(t.select("tc_id", "rev_current", "cnt", N))


def _pairs(
    stage: DataFrame, master: DataFrame, stage_cols: Sequence[str], master_cols: Sequence[str], key: str, master_key: str
) -> DataFrame:
    s = counted(stage, [_c(key).alias("tc_id"), *[_c(c) for c in stage_cols]], not_null=[key])
    m = _master(master, master_key).select("__mkey", F.col(master_key).alias("__mtc"), *[F.col(c).alias(f"m_{c}") for c in master_cols])
    return s.join(m, s["tc_id"] == m["__mkey"])


def _status_differs(new: str, old: str) -> Column:
    return ~F.upper(F.trim(_c(new))).eqNullSafe(F.upper(F.col(f"m_{old}")))


def _text_differs(new: str, old: str) -> Column:
    """Both sides have word characters, and these differ; NULL where a side has none."""
    return normalized_text(_c(new)) != normalized_text(F.col(f"m_{old}"))


def status_changes(stage: DataFrame, master: DataFrame, key: str = "TC_ID", new: str = "ITEM_STATUS", old: str = "item_status", master_key: str = "tc_id") -> DataFrame:
    """For status: trimmed, upper-cased staged status against the stored one, NULL-safe."""
    p = _pairs(stage, master, [new], [old], key, master_key)
    return expand_counts(
        p.where(_status_differs(new, old)).select(
            pipe_join("__mtc", _c(new)).alias("inp"),
            "tc_id",
            F.col(f"m_{old}").alias("status_current"),
            _c(new).alias("status_new"),
            N,
        )
    )


def attribute_changes(
    stage: DataFrame,
    master: DataFrame,
    new: str,
    old: str,
    aliases: tuple[str, str],
    key: str = "TC_ID",
    master_key: str = "tc_id",
    skip_null_old: bool = False,
) -> DataFrame:
    """NULL-safe exact difference between a staged and a stored attribute."""
    m = master.where(F.col(old).isNotNull()) if skip_null_old else master
    p = _pairs(stage, m, [new], [old], key, master_key)
    differs = ~_c(new).eqNullSafe(F.col(f"m_{old}"))
    cur, nw = aliases
    return expand_counts(p.where(differs).select("tc_id", F.col(f"m_{old}").alias(cur), _c(new).alias(nw), N))


def text_changes(
    stage: DataFrame,
    master: DataFrame,
    new: str,
    old: str,
    key: str = "TC_ID",
    master_key: str = "tc_id",
) -> DataFrame:
    """Pairs whose texts differ beyond case and non-word characters.

    Returns ``tc_id``, the stored master id (``master_tc_id``), the stored
    value ``current``, the staged value ``new`` and the occurrence count,
    already expanded. A side that normalises to nothing is not a change.
    """
    p = _pairs(stage, master, [new], [old], key, master_key)
    hit = p.where(_text_differs(new, old))
    return expand_counts(
        hit.select("tc_id", F.col("__mtc").alias("master_tc_id"), F.col(f"m_{old}").alias("current"), _c(new).alias("new"), N)
    )


def attribute_change_lines(stage: DataFrame, master: DataFrame, key: str = "TC_ID", master_key: str = "tc_id") -> DataFrame:
    """Loader lines of all status, name and description changes from one join: ``(kind, tc_id, inp)``."""
    p = _pairs(stage, master, ["ITEM_STATUS", "NAME", "DESCRIPTION"], ["item_status", "name", "description"], key, master_key)
    ignore = F.lit("IGNORE")
    changes = {
        "status": (_status_differs("ITEM_STATUS", "item_status"), ["__mtc", "ITEM_STATUS"]),
        "name": (_text_differs("NAME", "name"), ["__mtc", "NAME", ignore]),
        "description": (_text_differs("DESCRIPTION", "description"), ["__mtc", ignore, "DESCRIPTION"]),
    }
    lines = [F.when(differs, F.struct(F.lit(kind).alias("kind"), pipe_join(*fields).alias("inp"))) for kind, (differs, fields) in changes.items()]
    changed = p.select("tc_id", N, F.explode(F.array_compact(F.array(*lines))).alias("line"))
    return expand_counts(changed.select("line.kind", "tc_id", "line.inp", N))


def changed_columns(stage: DataFrame, master: DataFrame, key: str = "TC_ID", master_key: str = "tc_id") -> DataFrame:
    """Per staged key with a stored copy, the columns that differ from any copy: ``(tc_id, changed_columns)``.

    Names, descriptions, statuses, units and types are compared as in the change checks. The
    differing columns are joined with commas; the text is empty if nothing differs.
    """
    staged = ["NAME", "DESCRIPTION", "ITEM_STATUS", "UOM", "ENGINEERING_TYPE"]
    p = _pairs(stage, master, staged, ["name", "description", "item_status", "uom", "item_type"], key, master_key)
    tests = {
        "name": _text_differs("NAME", "name"),
        "description": _text_differs("DESCRIPTION", "description"),
        "status": _status_differs("ITEM_STATUS", "item_status"),
        "uom": F.col("m_uom").isNotNull() & ~F.col("UOM").eqNullSafe(F.col("m_uom")),
        "type": ~F.col("ENGINEERING_TYPE").eqNullSafe(F.col("m_item_type")),
    }
    changed = F.concat_ws(",", *[F.when(F.bool_or(test), F.lit(name)) for name, test in tests.items()])
    return p.groupBy("tc_id").agg(changed.alias("changed_columns"))


def subtype_changes(
    stage: DataFrame,
    master: DataFrame,
    relations: DataFrame,
    subtypes: Sequence[DataFrame],
    relation: str = "master_form",
    new: str = "ENGINEERING_TYPE",
    key: str = "TC_ID",
    master_key: str = "tc_id",
) -> DataFrame:
    """Staged types that differ from the type on the item's form: ``(tc_id, type_current, type_new)``.

    ``relations`` ties items to forms, ``(item_key, form_key, relation)``; only
    those named ``relation`` count. A form's record is in one of the
    ``subtypes``, ``(form_key, item_type)``; a form without record has no type.
    One row per staged row, stored copy and form. The comparison is exact, and
    NULL differs from any value but NULL. Items without such a form give no row.
    """
    s = counted(stage, [_c(key).alias("tc_id"), _c(new).alias("type_new")], not_null=[key])
    m = _master(master, master_key).select("__mkey", "item_key")
    forms = relations.where(F.col("relation") == relation).select("item_key", "form_key")
    types = reduce(DataFrame.unionByName, [t.select("form_key", F.col("item_type").alias("type_current")) for t in subtypes])
    typed = m.join(forms, "item_key").join(types.distinct(), "form_key", "left")
    j = s.join(typed, s["tc_id"] == typed["__mkey"])
    return expand_counts(j.where(~F.col("type_new").eqNullSafe(F.col("type_current"))).select("tc_id", "type_current", "type_new", N))


def known_by_other_id(
    stage: DataFrame, master: DataFrame, texts: dict[str, str], key: str = "TC_ID", master_key: str = "tc_id"
) -> DataFrame:
    """Staged rows new by their id whose texts a stored item has: ``(tc_id, known_tc_id, staged_rows)``.

    ``texts`` maps staged to stored columns; all of them must agree apart from
    case and non-word characters, and a text without word characters agrees with
    none. Both sides are reduced to distinct ids and texts before they meet, so
    a staged row counts once however many copies of the item match it.
    """
    shared = [f"__t{i}" for i in range(len(texts))]
    staged = counted(stage, [_c(key).alias("tc_id"), *[normalized_text(_c(c)).alias(t) for t, c in zip(shared, texts, strict=True)]])
    stored = _master(master, master_key, "known_tc_id")
    new = staged.dropna(subset=shared).join(stored.select(F.col("known_tc_id").alias("tc_id")).distinct(), "tc_id", "left_anti")
    known = stored.select("known_tc_id", *[normalized_text(_c(c)).alias(t) for t, c in zip(shared, texts.values(), strict=True)])
    pairs = new.join(known.dropna().distinct(), shared)
    return pairs.groupBy("tc_id", "known_tc_id").agg(F.sum(N).alias("staged_rows"))


def copy_conflicts(master: DataFrame, compared: dict[str, Column], master_key: str = "tc_id") -> DataFrame:
    """Items whose copies at different sites disagree: ``(tc_id, column_name, value, copies, owned_copies)``.

    ``compared`` gives, per column, the form in which its values are compared;
    a NULL there differs from nothing. Each distinct stored value of a
    disagreeing column is listed with the number of copies that hold it and of
    those owned where they sit.

    Copies are never paired: if an item's copies have two sites and two values,
    some two copies differ in both (a third site or value differs from one of
    any two), so the least and greatest site and value decide.
    """
    values = [
        F.struct(F.lit(c).alias("column_name"), _c(c).alias("value"), form.alias("form")) for c, form in compared.items()
    ]
    held = _master(master, master_key, "__id").select(F.col("__id").alias("tc_id"), "site", "owning_site", F.inline(F.array(*values)))
    held = held.where(F.col("value").isNotNull()).groupBy("tc_id", "column_name", "value", "form").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("owning_site").isNull()).alias("owned_copies"),
        F.min("site").alias("first_site"),
        F.max("site").alias("last_site"),
    )
    spread = held.where(F.col("form").isNotNull()).groupBy("tc_id", "column_name").agg(
        ((F.min("first_site") < F.max("last_site")) & (F.min("form") < F.max("form"))).alias("differ")
    )
    return held.join(spread.where("differ"), ["tc_id", "column_name"]).select("tc_id", "column_name", "value", "copies", "owned_copies")


def change_records(df: DataFrame, fields: Sequence[str | Column], sep: str = "|") -> Column:
    """A loader line from columns and literals; NULL fields are empty."""
    return pipe_join(*fields, sep=sep)
