"""Parsing dates typed as text in mixed formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagewise.functions.text import strip

# Date formats accepted in staged date columns, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy", "d-MMM-yyyy", "yyyyMMdd")

# Loose shape of each format: every text the format can parse matches it, so
# only matching values are handed to the (strict, slower) parser.
FORMAT_SHAPES = {
    "yyyy-MM-dd": r"^[+-]?\d{4,}-\d{2}-\d{2}$",
    "yyyy-MM-dd HH:mm:ss": r"^[+-]?\d{4,}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    "MM/dd/yyyy": r"^\d{2}/\d{2}/[+-]?\d{4,}$",
    "d-MMM-yyyy": r"^\d{1,2}-\p{L}{3,}-[+-]?\d{4,}$",
    "yyyyMMdd": r"^[+-]?\d{8,}$",
}


def parse_date(c: str | Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Stripped text parsed as ``timestamp_ntz`` by the first matching format.

    A value is tried only against formats whose loose shape it has (a cheap
    regular expression), then ``try_to_timestamp`` decides whether the format
    really fits (it never raises); only then is the strict
    ``to_timestamp_ntz`` evaluated. Invalid input yields NULL rather than an
    error, and no time zone is involved.
    """
    s = strip(c)
    tried = []
    for fmt in formats:
        parsed = F.when(F.try_to_timestamp(s, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(s, F.lit(fmt)))
        shape = FORMAT_SHAPES.get(fmt)
        tried.append(F.when(s.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*tried) if len(tried) > 1 else tried[0]


def decade_label(ts: Column) -> Column:
    """``1980s`` for a timestamp in 1987; ``0s`` for NULL."""
    year = F.year(ts).cast("string")
    return F.concat(F.coalesce(F.substring(year, 1, 3), F.lit("")), F.lit("0s"))
