"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to a password or token, access keys and long
hexadecimal runs. For everything else two Markov models of characters compete:
one learnt from random strings, one from ordinary words and identifiers. An unbroken
string, or what known forms leave of it, counts as a secret when the random model
explains it better by ``MARGIN``. Both models learn from strings that the known forms label in a bounded
sample of documents.

Spans count code points, end exclusive. Defined cases: a null text is empty; spans
of known forms may overlap each other, those that the models add overlap nothing.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.llm.common import read, text_slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Every access key and long hexadecimal run lies within such a string.
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WORD = re.compile(r"(?<![^\s])[A-Za-z0-9+/_=-]{6,}")

#: Whether a character, by its code up to 128, may be part of a string that the models score.
SCORED = np.array([chr(c).isalnum() or chr(c) in "+/_=-" for c in range(128)] + [False])
#: Characters that such a string has at least.
LEAST = 6
#: Characters from which a string without letters is scored; shorter ones are ordinary numbers, which no model can tell from random digits.
LEAST_DIGITS = 20

#: Which of the first 128 characters are small letters, capitals, digits, and others.
CLASSES = np.array([[chr(c).islower() for c in range(128)], [chr(c).isupper() for c in range(128)], [chr(c).isdigit() for c in range(128)], [not chr(c).isalnum() for c in range(128)]], float)

KINDS = ["assign", "access", "hex", "random"]
#: Documents from which the character models learn.
SAMPLE = 20_000
#: Log-likelihood ratio from which an unbroken string counts as random.
MARGIN = 12.0
REDACTED = "[secret]"

Span = tuple[int, int, int]


def known_spans(text: str) -> list[Span]:
    """(start, place in KINDS, end) of the known forms, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for u in UNBROKEN.finditer(text):
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, *u.span()) if m.end() - m.start() >= 20]
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, *u.span()) if m.end() - m.start() >= 24]
    return sorted(spans)


def character_pairs(text: str) -> np.ndarray:
    """Consecutive characters of an ASCII string as numbers below 128 * 128; it begins with a 0."""
    codes = np.frombuffer(b"\0" + text.encode("ascii"), np.uint8).astype(np.int64)
    return codes[:-1] * 128 + codes[1:]


def pair_counts(strings: list[str]) -> np.ndarray:
    """How often each pair of characters occurs in ASCII ``strings``, each beginning with a 0."""
    pairs = character_pairs("\0".join(strings))
    return np.bincount(pairs[pairs % 128 > 0], minlength=128 * 128)


def as_name(word: str, other: str) -> str:
    """An identifier made of ordinary words: joined, numbered or capitalised in one of the usual ways."""
    h = zlib.crc32(word.encode())
    number = h // 4096 % 10 ** (1 + h // 16 % 4)
    short, initials = word[: 1 + h // 64 % 4].upper(), other[: 1 + h // 256 % 3].upper()
    made = [
        f"{word}-{other}", f"{word}_{number}", f"{word}/{other}", f"{word}{number}", f"{word.upper()}-{number}", f"{word.upper()}_{other.upper()}",
        f"{word[:1].lower()}{other.capitalize()}{number}", f"{word.capitalize()}{other.capitalize()}", f"{short}{number % 10}/{initials}{number % 7}",
        f"{short}{number}-{word}", f"{word.capitalize()}/{other.capitalize()}", f"{short}-{initials}{number}", f"/{word}/{other}{number % 10}",
        f"{short}{number % 10}{initials}", f"{other.capitalize()}{short}", f"{number}-{word}",
    ]
    return made[h % 16]


def count_pairs(texts: Iterable[str | None]) -> np.ndarray:
    """How often each pair of characters occurs in ordinary strings (row 0) and random ones (row 1)."""
    counts = np.zeros((2, 128 * 128), np.int64)
    for t in texts:
        ordinary, random, last = [], [], "name"
        spans = known_spans(t or "")
        for start, kind, end in spans:
            value = ASSIGN.match(t, start, end)[2] if kind == 0 else t[start:end]
            if any(c.isdigit() for c in value):
                random.append(value)
        for m in WORD.finditer(t or ""):
            if not any(s < m.end() and m.start() < e for s, _, e in spans) and not m[0].isdigit():
                ordinary += [m[0], as_name(m[0], last)]
                last = m[0]
        counts += [pair_counts(ordinary), pair_counts(random)]
    return counts


def labelled_pairs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts of character pairs in strings labelled random (1) or ordinary (0): (label, pair, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count_pairs(t for part in text_slices(batches, "text") for t in part.column(0).to_pylist())
        label, pair = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pair), pa.array(counts[label, pair])], ["label", "pair", "n"])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "label long, pair long, n long").groupBy("label", "pair").agg(F.sum("n").alias("n"))


def log_ratio(pairs: np.ndarray) -> np.ndarray:
    """Log of how much likelier each character is after the one before it in random strings.

    Half of each model's weight lies on pairs of characters, half on pairs of classes (small and
    capital letters, digits, marks). So words of other languages, whose pairs of letters are new,
    still look ordinary, while a change of class at every other character doesn't.
    """
    logs = []
    ordinary, random = pairs.reshape(2, 128, 128).astype(float)
    # The labelled secrets are few and mostly hexadecimal; a random string may hold any letter after any other.
    plain = 1 - CLASSES[3]
    for counts in (ordinary, random + np.outer(plain, plain)):
        classes = CLASSES @ counts @ CLASSES.T + 1
        classes = CLASSES.T @ (classes / classes.sum(1, keepdims=True) / CLASSES.sum(1)) @ CLASSES
        logs.append(np.log((counts + 20 * classes) / (counts.sum(1, keepdims=True) + 20) + classes))
    return (logs[1] - logs[0]).ravel()


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> np.ndarray:
    """Character models from about ``sample`` documents, as one table of log ratios."""
    share = int(1_000_000 * min(1.0, sample / max(1, docs.count())))
    chosen = docs.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < share)
    pairs = np.zeros((2, 128 * 128), np.int64)
    for r in labelled_pairs(chosen, text).collect():
        pairs[r.label, r.pair] = r.n
    return log_ratio(pairs)


def spans_of(text: str, ratio: np.ndarray, margin: float = MARGIN) -> list[Span]:
    """Known forms, and unbroken strings beside them that look random."""
    spans = known_spans(text)
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128).astype(np.uint16)
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = SCORED[codes]
    for start, _, end in spans:
        inside[start + 1 : end + 1] = False
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= LEAST
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return spans
    # As in character_pairs, every string begins with a 0.
    pairs = codes % 128
    pairs[1:] += pairs[:-1] * 128
    pairs[starts] %= 128
    # The last value only closes a string that ends with the text.
    scores = np.add.reduceat(np.append(ratio[pairs], 0.0), np.stack([starts, ends], 1).ravel())[::2]
    random = scores >= margin
    found = zip(starts[random].tolist(), ends[random].tolist(), strict=True)
    return sorted(spans + [(s, 3, e) for s, e in found if e - s >= LEAST_DIGITS or any(c.isalpha() for c in text[s:e])])


def find_secrets(docs: DataFrame, ratio: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """id and spans: an array of (kind, start, end) by start, then kind."""
    kind = docs.schema[doc_id].dataType.simpleString()
    parts = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            spans = [[(KINDS[k], s, e) for s, k, e in spans_of(t or "", ratio)] for t in part.column(1).to_pylist()]
            rows = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in one] for one in spans]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.list_(pa.struct(parts)))], ["id", "spans"])

    narrow = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, f"id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>").withColumnRenamed("id", doc_id)


def redact_text(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, ratio: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by REDACTED; a null text stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            at = part.schema.get_field_index(text)
            clean = [t if t is None else redact_text(t, spans_of(t, ratio)) for t in part.column(at).to_pylist()]
            yield part.set_column(at, part.schema.field(at), pa.array(clean, part.schema.field(at).type))

    return docs.mapInArrow(run, T.StructType(docs.schema.fields))


def secrets_query(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    found = find_secrets(docs, fit(docs))

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
