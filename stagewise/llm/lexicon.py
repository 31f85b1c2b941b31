"""Encode texts through an automaton of frequent words, and decode them again.

Words are counted over the whole corpus. The most frequent ones are compiled into
a minimal acyclic automaton whose transitions carry numbers; their sum along a
word is the word's place in a table of token ids. Words share prefixes and
suffixes, so the file stays small. Spark ships it to every executor, where the
worker processes map it into memory and so share one copy. Words that it does not
hold are merged exactly by the tokenizer's own merge ranks. The choice of words
changes speed alone, never ids.

Defined cases: a null or empty text has no ids; special tokens written in a text
become their ids, as the tokenizers library has it.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.bpe import Encoder, Merges, PairMap, worker_encoder
from stagewise.llm.common import read, saved, text_slices
from stagewise.workspace import fresh_path

#: Words that the automaton holds.
WORDS = 100_000
#: Distinct words that a task counts before it passes its counts on.
COUNTED = 300_000


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each space-separated word occurs: (word, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for part in text_slices(batches, "text"):
            for t in part.column(0).to_pylist():
                counts.update((t or "").split(" "))
            if len(counts) > COUNTED:
                yield flush()
        yield flush()

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def minimal_automaton(words: list[bytes]) -> tuple[list[tuple[int, int, int, int]], list[int]]:
    """Transitions (state, byte, target, words before) and final states; state 0 is the start.

    ``words`` are distinct and sorted. Two states merge when the same endings follow both.
    """
    states: dict[tuple, int] = {}
    sizes: list[int] = []
    path: list[list] = [[False, []]]
    previous = b""

    def close(depth: int) -> None:
        """Turn the open states below ``depth`` into shared ones."""
        while len(path) > depth + 1:
            final, edges = path.pop()
            key = (final, tuple(edges))
            if key not in states:
                states[key] = len(states)
                sizes.append(final + sum(sizes[t] for _, t in edges))
            path[-1][1].append((previous[len(path) - 1], states[key]))

    for word in words:
        common = len(os.path.commonprefix([previous, word]))
        close(common)
        previous = word
        path.extend([False, []] for _ in word[common:])
        path[-1][0] = True
    close(0)
    transitions, finals = [], []
    for state, (final, edges) in [(0, (path[0][0], path[0][1])), *((i + 1, key) for key, i in states.items())]:
        before = int(final)
        if final:
            finals.append(state)
        for byte, target in edges:
            transitions.append((state, byte, target + 1, before))
            before += sizes[target]
    return transitions, finals


class Lexicon:
    """Word to ids by automaton, over one flat array that can be memory-mapped."""

    def __init__(self, flat: np.ndarray):
        slots, states, words = (int(n) for n in flat[:3])
        keys, values, self.final, self.starts, self.ids = np.split(flat[3:], np.cumsum([slots, slots, states, words + 1]))
        self.moves = PairMap(keys, values)

    @staticmethod
    def compile(words: list[bytes], merges: Merges) -> np.ndarray:
        words = sorted(set(words) - {b""})
        transitions, finals = minimal_automaton(words)
        state, byte, target, before = np.array(transitions, np.int64).reshape(-1, 4).T
        moves = PairMap.build(state, byte, target << 32 | before)
        final = np.zeros(int(target.max(initial=0)) + 1, np.int64)
        final[finals] = 1
        ids = merges.encode(words)
        starts = np.cumsum([0, *(len(x) // 4 for x in ids)])
        head = [len(moves.keys), len(final), len(words)]
        return np.concatenate([head, moves.keys, moves.values, final, starts, np.frombuffer(b"".join(ids), "<u4")]).astype(np.int64)

    def __call__(self, words: list[bytes]) -> list[bytes | None]:
        """Ids of each word, None for those that the automaton does not hold."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(words), np.uint8)
        state, place = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        going, step = np.flatnonzero(lengths > 0), 0
        while len(going):
            move = self.moves.get(state[going], data[begin[going] + step])
            known = move >= 0
            state[going[~known]] = -1
            going, move = going[known], move[known]
            state[going] = move >> 32
            place[going] += move & 0xFFFFFFFF
            step += 1
            going = going[lengths[going] > step]
        held = np.flatnonzero((state > 0) & (self.final[np.maximum(state, 0)] == 1))
        out: list[bytes | None] = [None] * len(words)
        first, last = self.starts[place[held]], self.starts[place[held] + 1]
        for k, a, b in zip(held.tolist(), first.tolist(), last.tolist(), strict=True):
            out[k] = self.ids[a:b].astype("<u4").tobytes()
        return out


def ship(spark: SparkSession, flat: np.ndarray) -> str:
    """Put the array into the shared folder and have Spark copy it to every executor; its file name."""
    name = f"lexicon-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(fresh_path(spark, "llm", "lexicon"), name)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(flat.tobytes()))
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def frequent_words(docs: DataFrame, text: str = "text", words: int = WORDS) -> list[bytes]:
    """At most ``words`` of the most frequent words, each with the space that goes before it."""
    counts = saved(word_counts(docs, text).withColumn("level", F.floor(8 * F.log2("n"))), "word_counts")
    # Whole levels of frequency are taken, so the driver gets the chosen words alone.
    total, lowest = 0, None
    for r in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += r["count"]
        if total > words:
            break
        lowest = r.level
    chosen = counts.where(F.col("level") >= F.lit(lowest)).select("word").collect()
    return [b" " + r.word.encode() for r in chosen if r.word.isalpha()]


def encode_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """id, ids (little-endian 32-bit integers) and decoded (the text that the ids stand for)."""
    name = ship(docs.sparkSession, Lexicon.compile(frequent_words(docs, text, words), Merges(tokenizer)))

    def make(path: str) -> Encoder:
        return Encoder(Merges(path.partition("\n")[0]), Lexicon(np.memmap(SparkFiles.get(name), np.int64, "r")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(f"{tokenizer}\n{name}", make)
        for part in text_slices(batches, "text"):
            ids = encoder.encode(t or "" for t in part.column(1).to_pylist())
            decoded = [encoder.decode(x).decode("utf-8", "replace") for x in ids]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    kind = docs.schema[doc_id].dataType.simpleString()
    narrow = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", doc_id)


def encoding_query(spark: SparkSession, folder: str) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(read(spark, folder, "documents"), tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
