"""Loader input files: change records as text for a downstream loader."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stagewise.sinks import files
from stagewise.sinks.tables import observe_rows, observed_rows

HEADER = "INPUT"
HEADER_FILE = "part-0000-header"


def write_loader_input(df: DataFrame, directory: str, name: str) -> tuple[str, int] | None:
    """(utility mode): write a one-column result as ``<name>_<n>.txt``.

    The output is a folder of UTF-8 text parts with CRLF line ends, values
    written as they are (no quoting, no trimming). Its first file, named to
    sort before Spark's part files, holds the ``INPUT`` header line, so the
    parts read in name order form the loader file. ``n`` is the row count,
    observed during the write; the folder is renamed to carry it. An empty
    result writes nothing. Returns ``(file_name, n)`` or ``None``.
    """
    if len(df.columns) != 1:
        raise ValueError("a loader input file holds exactly one column")
    spark = df.sparkSession
    out, obs = observe_rows(df.select(df.columns[0]), "rows")
    tmp = f"{directory}/_writing_{files.safe_file_name(name)}"
    out.write.option("lineSep", "\r\n").text(tmp)
    n = observed_rows(obs) or 0
    if n == 0:
        files.delete_own(spark, tmp)
        return None
    files.write_small_file(spark, f"{tmp}/{HEADER_FILE}", (HEADER + "\r\n").encode("utf-8"))
    final = f"{files.safe_file_name(name)}_{n}.txt"
    files.rename(spark, tmp, f"{directory}/{final}")
    return final, n


def write_loader_inputs(
    results: dict[str, DataFrame], directory: str, mode: str = "utility"
) -> list[tuple[str, str, int]]:
    """Loader inputs for several rule results.

    In ``utility`` mode a one-column result becomes a text file (see
    ``write_loader_input``); wider results, and every result in ``bulk``
    mode, become workbooks in a folder ``<name>_<n>``. Empty results write
    nothing. Returns ``(rule, output, rows)`` for what was written.
    """
    from stagewise.sinks.tables import observe_rows, observed_rows
    from stagewise.sinks.workbook import write_workbooks

    out = []
    for name, df in results.items():
        if mode == "utility" and len(df.columns) == 1:
            written = write_loader_input(df, directory, name)
            if written:
                out.append((name, f"{directory}/{written[0]}", written[1]))
            continue
        spark = df.sparkSession
        tmp = f"{directory}/_writing_{files.safe_file_name(name)}"
        manifest = write_workbooks(df, tmp, freeze_cols=0).collect()
        n = sum(int(r["rows"]) for r in manifest)
        if n == 0:
            if files.exists(spark, tmp):
                files.delete_own(spark, tmp)
            continue
        final = f"{directory}/{files.safe_file_name(name)}_{n}"
        files.rename(spark, tmp, final)
        out.append((name, final, n))
    return out
