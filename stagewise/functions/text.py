"""Column expressions for cleaning and checking text.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and never
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, the set that "any
# Unicode space" means when values are stripped.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Status words that are upper-cased rather than title-cased.
UPPER_STATUS_WORDS = ("active", "legacy", "inactive", "stop", "mfg", "eng")

# Words a spreadsheet or CSV reader treats as a missing cell.
FILE_NA_WORDS = (
    "", "N/A", "NA", "NULL", "null", "NaN", "nan", "#N/A", "#NA", "n/a", "None",
    "<NA>", "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN", "#N/A N/A",
)

# Words that a profile counts as "NA words" in raw text (exact, case-sensitive).
PROFILE_NA_WORDS = ("N/A", "NA", "NULL", "null", "NaN", "nan", "#N/A", "#NA", "n/a", "None")

# Java regular expressions used by the checks.
SPACE = r"(?U)\s"
MISPLACED = r"(?U)\s:|:\s|\s\z"
SPECIAL = r"""[/\\$#%~,"`?*()|^!]"""
CONTROL = r"[\x00-\x1F\x7F-\x9F]"
NON_ASCII = r"[^\x00-\x7F]|\\"
NON_WORD = r"[^\p{L}\p{Nd}_]"
TITLE_RUNS = r"\p{L}+|\P{L}+"
SUFFIX = r":[^\r\n]*"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_empty(c: str | Column) -> Column:
    """NULL for the empty string, the value otherwise."""
    return F.nullif(col_of(c), F.lit(""))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def strip_or_null(c: str | Column) -> Column:
    """Strip white space; a value left empty becomes NULL."""
    return null_if_empty(strip(c))


def title_case(c: str | Column) -> Column:
    """Capitalise each letter that follows a non-letter and lower the rest.

    ``phase-out`` gives ``Phase-Out``, which ``initcap`` would not.
    Capitalising is upper-casing; the few letters with a separate title-case
    form (digraphs such as U+01C4, or ß) become their upper-case form.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(TITLE_RUNS), 0)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.left(r, F.lit(1))), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(col_of(c).isNull(), None).otherwise(F.array_join(cased, ""))


def clean_id(c: str | Column) -> Column:
    """Identifier cleaning: strip, upper-case, empty to NULL."""
    return F.upper(strip_or_null(c))


def clean_status(c: str | Column, upper_words: tuple[str, ...] = UPPER_STATUS_WORDS) -> Column:
    """Status cleaning: strip, then upper-case known words and title-case others."""
    s = strip_or_null(c)
    return F.when(F.lower(s).isin(*upper_words), F.upper(s)).otherwise(title_case(s))


def normalized_text(c: str | Column) -> Column:
    """Text reduced to letters, digits and underscores, upper-cased; empty gives NULL."""
    return F.upper(null_if_empty(F.regexp_replace(col_of(c), NON_WORD, "")))


def repair_control(c: str | Column) -> Column:
    """Replace each control character with one space."""
    return F.regexp_replace(col_of(c), CONTROL, " ")


def ascii_escape(c: str | Column) -> Column:
    """Escape non-ASCII characters and backslashes as ``\\XXXX`` UTF-16 units.

    Each code point is encoded as UTF-16BE and written as groups of four
    upper-case hex digits, so a character beyond U+FFFF gives two groups.
    """
    chars = F.regexp_extract_all(col_of(c), F.lit(r"(?s)."), 0)
    escaped = F.transform(
        chars,
        lambda ch: F.when(
            ch.rlike(NON_ASCII),
            F.regexp_replace(F.hex(F.encode(ch, "UTF-16BE")), r"(.{4})", r"\\$1"),
        ).otherwise(ch),
    )
    return F.when(col_of(c).isNull(), None).otherwise(F.array_join(escaped, ""))


def first_match(c: str | Column, pattern: str, missing: str = "None") -> Column:
    """The first part of a text that matches ``pattern``, or ``missing``."""
    return F.coalesce(null_if_empty(F.regexp_extract(col_of(c), pattern, 0)), F.lit(missing))


def id_suffix(c: str | Column, missing: str = "None") -> Column:
    """Text from the first colon to the end of the line, or ``missing``."""
    return first_match(c, SUFFIX, missing)


def pipe_join(*fields: str | Column, sep: str = "|") -> Column:
    """Join fields with a separator, writing NULL fields as empty text."""
    return F.concat_ws(sep, *[F.coalesce(col_of(f).cast("string"), F.lit("")) for f in fields])
