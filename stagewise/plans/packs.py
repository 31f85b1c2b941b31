"""Rule packs: named checks run in order, with an audit log row per rule.

A rule builds a DataFrame from a context (for the item pack, an
``ItemContext``). ``run_pack`` materialises every rule - a failure is
recorded and the remaining rules still run - and returns the outcomes and
the audit log. Rules run on a small thread pool: each rule is its own Spark
job, and overlapping them keeps the cluster busy while a short job's tasks
finish. Only counts and error messages reach the driver.

A pack may also come from a SQL file of ``;``-terminated statements, each
titled by its first ``--`` comment line; statements are run with
``spark.sql(text, args=params)`` so values are bound, never pasted in.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.sinks.tables import PARQUET_CODEC, observe_rows, observed_rows, write_table

log = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    "seq bigint, run_date timestamp_ntz, table_name string, mode string, sql_package string, "
    "sql_name string, result bigint, sql_definition string"
)


@dataclass(frozen=True)
class Rule:
    """A named check.

    ``kind`` is ``"count"`` for counting rules, the ones a summary runs;
    ``group_col`` and ``count_col`` name the result columns that a summary
    reports as group and count (no ``group_col``: the group is NULL).
    ``row_test`` is set for rules whose result is one row per staged row
    passing a test: their row counts can then share one scan. ``scalar`` is
    set for counting rules whose result is one aggregate value over the
    staged rows: a summary computes all of them in one aggregate.
    """

    name: str
    severity: str
    build: Callable[[object], DataFrame]
    kind: str = "rows"
    group_col: str | None = None
    count_col: str | None = None
    definition: str = ""
    row_test: Callable[[object], Column] | None = None
    scalar: Callable[[object], Column] | None = None


@dataclass
class RuleOutcome:
    seq: int
    rule: Rule
    rows: int | None
    error: str | None = None
    frame: DataFrame | None = None

    @property
    def status(self) -> str:
        return "failed" if self.error is not None else "ok"


@dataclass
class PackRun:
    outcomes: list[RuleOutcome]
    log: DataFrame
    run_date: dt.datetime
    info: dict = field(default_factory=dict)

    def findings(self) -> dict[str, DataFrame]:
        return {o.rule.name: o.frame for o in self.outcomes if o.frame is not None}


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


Sink = Callable[[Rule, DataFrame], int]


def count_rows(rule: Rule, df: DataFrame) -> int:
    """Default materialisation: count the result rows."""
    return df.count()


def _run_one(seq: int, rule: Rule, ctx, sink: Sink) -> RuleOutcome:
    try:
        df = rule.build(ctx)
        n = sink(rule, df)
        return RuleOutcome(seq, rule, int(n), None, df)
    except Exception as e:  # a failed rule is recorded and the pack goes on
        log.warning("rule %s failed: %s", rule.name, e)
        return RuleOutcome(seq, rule, None, f"{type(e).__name__}: {e}", None)


def run_pack(
    spark: SparkSession,
    rules: Sequence[Rule],
    ctx,
    table_name: str,
    mode: str = "REPORT",
    package: str = "ITEM_LOAD",
    clock: Callable[[], dt.datetime] = utc_now,
    sink: Sink = count_rows,
    concurrency: int = 8,
    fuse_over: Callable[[object], DataFrame] | None = None,
) -> PackRun:
    """Run ``rules`` over ``ctx`` and build the audit log.

    Rule names must be unique. ``seq`` follows the order of ``rules`` from 1,
    whatever order the jobs finish in. ``result`` is the number of result rows
    (so a single count logs 1) and NULL for a failed rule.

    When only counts are wanted (the default sink) and ``fuse_over`` gives the
    table that rules with a ``row_test`` filter, their counts come from one
    shared aggregate over it; if that job fails, each of them runs alone, so
    a failure still stays with its rule.
    """
    names = [r.name for r in rules]
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise ValueError(f"repeated rule names: {sorted(dupes)}")
    run_date = clock()
    fused = _fused_counts(rules, ctx, fuse_over) if sink is count_rows and fuse_over is not None else {}
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = {
            i: pool.submit(_run_one, i, r, ctx, sink) for i, r in enumerate(rules, start=1) if r.name not in fused
        }
        outcomes = [
            RuleOutcome(i, r, fused[r.name], None, None) if r.name in fused else futures[i].result()
            for i, r in enumerate(rules, start=1)
        ]
    rows = [
        (o.seq, run_date, table_name.upper(), mode.upper(), package.upper(), o.rule.name, o.rows, o.rule.definition)
        for o in outcomes
    ]
    return PackRun(outcomes, spark.createDataFrame(rows, AUDIT_SCHEMA), run_date)


def _fused_counts(rules: Sequence[Rule], ctx, fuse_over) -> dict[str, int]:
    """Row counts of ``row_test`` and ``scalar`` rules from one aggregate; empty if it fails.

    A ``scalar`` rule's result is one aggregate value, so it has exactly one
    row whenever its aggregate runs.
    """
    tested = [r for r in rules if r.row_test is not None]
    scalars = [r for r in rules if r.scalar is not None and r.row_test is None]
    if not tested and not scalars:
        return {}
    try:
        base = fuse_over(ctx)
        aggs = [F.count_if(F.coalesce(r.row_test(ctx), F.lit(False))).alias(f"r{i}") for i, r in enumerate(tested)]
        aggs += [r.scalar(ctx).alias(f"s{i}") for i, r in enumerate(scalars)]
        row = base.agg(*aggs).first()
        out = {r.name: int(row[f"r{i}"]) for i, r in enumerate(tested)}
        out.update({r.name: 1 for r in scalars})
        return out
    except Exception as e:  # each rule then runs on its own and records its own failure
        log.warning("fused counts failed, running rules one by one: %s", e)
        return {}


def append_audit_log(run: PackRun, table: str = "pack_run_log") -> str:
    """Append the run's audit rows to the run log table."""
    return write_table(run.log, table, mode="append")


def summarize_pack(rules: Sequence[Rule], ctx, scalar_over: Callable[[object], DataFrame] | None = None) -> DataFrame:
    """The counting rules only, as ``(rule, grp, count)``; writes nothing.

    One row per result row of each counting rule; ``grp`` is the group value
    as text (NULL for a single count). With ``scalar_over``, the rules that
    have a ``scalar`` aggregate are computed together in one aggregate over
    that table (one scan instead of one per rule); the other rules are
    combined with it lazily into one plan.
    """
    parts = []
    fused = [r for r in rules if r.kind == "count" and r.scalar is not None] if scalar_over is not None else []
    if fused:
        agg = scalar_over(ctx).agg(*[r.scalar(ctx).cast("bigint").alias(f"s{i}") for i, r in enumerate(fused)])
        parts.append(
            agg.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(F.lit(r.name).alias("rule"), F.lit(None).cast("string").alias("grp"), F.col(f"s{i}").alias("count"))
                            for i, r in enumerate(fused)
                        ]
                    )
                )
            )
        )
    for r in rules:
        if r.kind != "count" or r in fused:
            continue
        df = r.build(ctx)
        grp = F.col(r.group_col).cast("string") if r.group_col else F.lit(None).cast("string")
        parts.append(df.select(F.lit(r.name).alias("rule"), grp.alias("grp"), F.col(r.count_col).cast("bigint").alias("count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def findings_sink(directory: str, fmt: str = "parquet") -> Sink:
    """Write each non-empty rule's result as ``<title> - Rows <n>``.

    ``fmt`` is a Spark file format (``parquet``, ``csv``, ...) or ``xlsx``
    (workbooks, one per partition). Headers are upper-cased. The row count is observed during the write; the
    output folder is then renamed to carry it, and an empty result's folder
    (made by this write) is removed.
    """
    from stagewise.sinks import files

    def sink(rule: Rule, df: DataFrame) -> int:
        out = df.toDF(*[c.upper() for c in df.columns])
        tmp = f"{directory}/_writing_{files.safe_file_name(rule.name)}"
        if fmt == "xlsx":
            from stagewise.sinks.workbook import write_workbooks

            n = sum(int(r["rows"]) for r in write_workbooks(out, tmp, freeze_cols=0).collect())
        else:
            out, obs = observe_rows(out, "rows")
            writer = out.write.mode("overwrite").format(fmt)
            if fmt == "csv":
                writer = writer.option("header", True)
            elif fmt == "parquet":
                writer = writer.option("compression", PARQUET_CODEC)
            writer.save(tmp)
            n = observed_rows(obs) or 0
        if n == 0:
            if files.exists(df.sparkSession, tmp):
                files.delete_own(df.sparkSession, tmp)
        else:
            files.rename(df.sparkSession, tmp, f"{directory}/{files.safe_file_name(rule.name)} - Rows {n}")
        return n

    return sink


# A quoted text, which may hold dashes, or a comment up to the end of its line.
_COMMENT = re.compile(r"'[^']*'|--[ \t]*(?P<text>[^\r\n]*)")
_PLACEHOLDER = re.compile(r"\{([A-Za-z_]\w*)\}")


def parse_pack_file(text: str) -> list[tuple[str, str]]:
    """Split a pack file into ``(title, sql)`` pairs.

    Statements end with ``;`` at the end of a line; a statement's title is its
    first ``--`` comment that isn't blank. Missing and repeated titles are rejected.
    """
    out: list[tuple[str, str]] = []
    for piece in re.split(r";[ \t]*(?:\r?\n|$)", text):
        if not _COMMENT.sub(lambda m: m.group() if m["text"] is None else "", piece).strip():
            continue
        titles = [m["text"].strip() for m in _COMMENT.finditer(piece) if m["text"] and m["text"].strip()]
        if not titles:
            raise ValueError(f"statement without a '--' title: {piece.strip()[:60]!r}")
        out.append((titles[0], piece.strip()))
    names = [t for t, _ in out]
    dupes = {t for t in names if names.count(t) > 1}
    if dupes:
        raise ValueError(f"repeated rule titles: {sorted(dupes)}")
    return out


def fill_placeholders(text: str, names: dict[str, str]) -> str:
    """Put ``names`` in the place of their ``{placeholders}``.

    They become part of the SQL, so each must be a plain name: letters, digits, ``_`` and ``.``.
    """
    bad = [v for v in names.values() if not re.fullmatch(r"[\w.]+", v)]
    if bad:
        raise ValueError(f"not a plain name: {bad}")
    unknown = set(_PLACEHOLDER.findall(text)) - set(names)
    if unknown:
        raise ValueError(f"unknown placeholders: {sorted(unknown)}")
    return _PLACEHOLDER.sub(lambda m: names[m.group(1)], text)


def sql_rules(pack: list[tuple[str, str]], params: dict | None = None) -> list[Rule]:
    """Rules from SQL text; the staged table is bound as ``IDENTIFIER(:table)``.

    The context passed to ``run_pack`` must expose ``spark``; ``params`` are
    bound as named parameters. A title starting with ``ISSUE`` marks an issue.
    """
    rules = []
    for title, sql in pack:
        def build(ctx, sql=sql):
            return ctx.spark.sql(sql, args=params or {})

        severity = "ISSUE" if title.upper().startswith("ISSUE") else "INFO"
        rules.append(Rule(title, severity, build, definition=sql))
    return rules
