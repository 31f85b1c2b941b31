"""Group spelling variants: words one letter apart, tied to the more frequent form.

Two words are near if one inserted, deleted or replaced character turns one into the other.
The search uses a bit-sliced index of a vocabulary: for every (position, letter) a set of
words as bits. A word is looked up letter by letter. One set of bits holds the words that
agree so far; three more hold those with one replaced, one additional or one missing letter,
read at the shifted position. Each step is a few AND and OR operations on whole machine words,
for many words looked up at once. The index lists frequent words first, so the first bit
left over is the best form, and no pairs are ever written out.

One error leaves the front or the back half of a word as it is. Words are therefore dealt to
groups by either half, and each group is searched on its own. Pairs that agree in the front
half count where the front was dealt, all others where the back was, so each counts once.

Defined cases: null texts have no words. Only A-Z is lower-cased. Ties go to the first form in
code-point order. A form is at least twice as frequent as its variant, so chains of forms end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.common import run_counts, saved, text_slices

#: Letters of western European languages.
LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
COUNTED = 1 << 20
#: Words that share an index.
INDEX_WORDS = 4096
#: Machine words (of 64 bits) in one set of bits per word looked up.
BLOCK = 1 << 19


def word_counts(docs: DataFrame, text_column: str = "text", least_length: int = 5) -> DataFrame:
    """(word, n) of all maximal runs of ``LETTERS`` with at least ``least_length`` characters."""
    runs = re.compile(f"[{LETTERS}]{{{least_length},}}")
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for piece in text_slices(batches, "text"):
            for text in piece.column(0).to_pylist():
                found.update(run_counts(text or "", runs))
            if len(found) > COUNTED:
                yield pa.record_batch([list(found), list(found.values())], schema=schema)
                found.clear()
        yield pa.record_batch([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], schema=schema)

    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def first_bits(found: np.ndarray) -> np.ndarray:
    """For each row of 64-bit words, the place of its first set bit."""
    at = (found != 0).argmax(1)
    word = found[np.arange(len(found)), at]
    return at * 64 + np.bitwise_count((word & (~word + np.uint64(1))) - np.uint64(1))


def near_in_group(words: list[str], short: int, front: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(place, near words, first near word) of those of ``words`` with a near word.

    All ``words`` have ``short`` or ``short + 1`` characters. Only pairs of which one has ``short``
    and that agree in their front half are found, or only those that don't (``front`` unset).
    """
    letters = np.array(words, f"<U{short + 1}").view(np.uint32).reshape(len(words), short + 1)
    lengths = np.where(letters[:, short] == 0, short, short + 1)
    width = -(-len(words) // 64)

    def bits(held: np.ndarray) -> np.ndarray:
        out = np.zeros((*held.shape[:-1], width * 64), bool)
        out[..., : held.shape[-1]] = held
        return np.packbits(out, axis=-1, bitorder="little").view(np.uint64)

    is_short, is_long = bits(lengths == short), bits(lengths == short + 1)
    # Per position: its letters in order, and the words with each of them there.
    index = []
    for column in letters.T:
        kinds = np.unique(column)
        index.append((kinds, bits(kinds[:, None] == column)))

    step = max(1, BLOCK // width)
    for length in (short, short + 1):
        places = np.flatnonzero(lengths == length)
        for some in (places[at : at + step] for at in range(0, len(places), step)):

            def held(position: int, letter_of: int, some: np.ndarray = some) -> np.ndarray:
                """Words with, at ``position``, the letter that each word looked up has at ``letter_of``."""
                kinds, sets = index[position]
                wanted = letters[some, letter_of]
                row = np.minimum(np.searchsorted(kinds, wanted), len(kinds) - 1)
                return np.where((kinds[row] == wanted)[:, None], sets[row], np.uint64(0))

            same = np.full((len(some), width), ~np.uint64(0))
            replaced, missing = np.zeros_like(same), np.zeros_like(same)
            added = same.copy()
            half = None
            for p in range(length):
                if p == short // 2:
                    half = same
                here = held(p, p)
                if length == short:
                    replaced = (replaced & here) | (same & ~here)
                    added = (added & held(p + 1, p)) | (same & here)
                else:
                    missing = (missing & held(p - 1, p) if p else missing) | same
                same = same & here
            found = (replaced & is_short) | (added & is_long) if length == short else missing & is_short
            found &= half if front else ~half
            near = np.bitwise_count(found).sum(1)
            hit = near > 0
            yield some[hit], near[hit], first_bits(found[hit])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of the ``words`` (distinct word, n) that have a near word; form is the most frequent one."""
    lengths = words.groupBy(F.length("word").alias("length")).count()
    groups = lengths.select(F.explode(F.array(F.col("length"), F.col("length") - 1)).alias("short"), "count")
    groups = groups.groupBy("short").agg((F.sum("count") / INDEX_WORDS).cast("int").alias("more"))
    dealt = words.withColumn("short", F.explode(F.array(F.length("word"), F.length("word") - 1))).where("short > 0").join(groups, "short")
    half = F.floor(F.col("short") / 2).cast("int")
    sides = F.array(
        F.struct(F.lit(True).alias("front"), F.left("word", half).alias("part")),
        F.struct(F.lit(False).alias("front"), F.right("word", F.col("short") - half).alias("part")),
    )
    dealt = dealt.select("word", "n", "short", "more", F.inline(sides))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("part"), F.col("more") + 1)).drop("more")
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n", "descending"), ("word", "ascending")])
        found = near_in_group(group["word"].to_pylist(), group["short"][0].as_py(), group["front"][0].as_py())
        tables = [schema.empty_table()]
        for place, near, first in found:
            columns = [group["word"].take(place), pa.array(near, pa.int64()), group["word"].take(first), group["n"].take(first)]
            tables.append(pa.table(columns, schema=schema))
        return pa.concat_tables(tables)

    found = dealt.groupBy("short", "front", "part").applyInArrow(search, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends. Each round doubles the steps taken."""
    ahead = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ahead.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        moved = ahead.join(further, F.col("root") == F.col("_word"), "left")
        moved = saved(moved.select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "forms")
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ahead


def spelling_variants(
    docs: DataFrame, text_column: str = "text", least_length: int = 5, least_count: int = 3, times: float = 2
) -> DataFrame:
    """Every frequent word of ``docs`` with its form and root: ``(word, form, root, n, n_near, form_n)``.

    Words have at least ``least_length`` characters and occur ``least_count`` times. The form is the
    most frequent near word if it is at least ``times`` as frequent, else null; the root is the last
    form reached from a word, or the word itself.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = saved(word_counts(docs, text_column, least_length).where(F.col("n") >= least_count), "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= F.col("n") * times
    near = saved(
        near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")),
        "near_words",
    )
    out = near.join(last_forms(near.where("form IS NOT NULL")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
