"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, followed by the same documents
again for each repeat allowed. A document's virtual finish time is the number of words its
queue has handed out with it, divided by the source's weight. All queues are sorted together
by that time and cut where the total budget is spent. Thus heavier sources hand out more, and
when a source has nothing left the others share what remains by their weights, without any
source being planned on its own.

Running sums are taken over slices of about ``SLICE_ROWS`` rows, then over the slices' sums, so
a source that holds most of the corpus is spread over many tasks.

Defined cases: null and empty texts have size 0 and are taken 0 words. A null source is a
source like any other. Sources without a weight get none. Documents are taken whole; rows that
repeat an id count as documents of their own. The same rows and seed give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.llm.common import read, saved

#: What separates words.
SPACES = " \t\n\x0b\x0c\r"
#: Rows whose running sum one task takes.
SLICE_ROWS = 100_000


def word_count(text: str | Column) -> Column:
    """Number of words of a text: each word, with the spaces behind it, becomes one character."""
    words = F.regexp_replace(F.ltrim(text, F.lit(SPACES)), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.coalesce(F.length(words), F.lit(0)).cast("bigint")


def fill_level(sources: DataFrame, budget: float, most: int) -> float:
    """Words per unit of weight at which all sources together give ``budget`` words.

    ``sources`` has ``source_size`` and ``weight``. A source gives ``most`` times its size at
    most; what it can't give raises the level for the rest until nothing changes.
    """
    level, full_before = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("source_size") * most
        spent, weight, count = sources.agg(
            F.sum(F.when(full, F.col("source_size") * most)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if not weight or count == full_before:
            return level if weight else float("inf")
        level, full_before = (budget - (spent or 0)) / weight, count


def running_sums(sizes: DataFrame) -> DataFrame:
    """``sizes`` (source, doc_id, size, order) with ``handed``: words its source has handed out with a document, in order."""
    slices = sizes.count() // SLICE_ROWS + 1
    width = min((1 << 63) // slices + 1, (1 << 63) - 1)
    cut = sizes.withColumn("slice", F.expr(f"shiftrightunsigned(order, 1) div {width}L"))
    sums = cut.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("source").alias("_source"), F.col("slice").alias("_slice"), F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    joined = cut.withColumn("within", F.sum("size").over(within)).join(
        sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))
    )
    return joined.withColumn("handed", F.col("before") + F.col("within")).drop("_source", "_slice", "slice", "before", "within")


def first_beyond(entries: DataFrame, budget: float) -> tuple | None:
    """The first of ``entries`` (place, size), sorted by place, with which their sizes exceed ``budget``.

    Entries are dealt to tasks by ranges of place. The ranges' sums tell which range holds the
    cut, and only that range is summed row by row.
    """
    parts = entries.count() // SLICE_ROWS + 1
    dealt = entries.repartitionByRange(parts, "place").withColumn("part", F.spark_partition_id())
    dealt = saved(dealt, "mix_ranges")
    sums = dealt.groupBy("part").agg(F.sum("size").alias("part_size"))
    until = F.sum("part_size").over(Window.orderBy("part"))
    crossed = sums.withColumn("until", until).where(F.col("until") > budget).orderBy("part").first()
    if crossed is None:
        return None
    rows = dealt.where(F.col("part") == crossed["part"])
    so_far = F.sum("size").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    left = budget - (crossed["until"] - crossed["part_size"])
    return rows.withColumn("so_far", so_far).where(F.col("so_far") > left).orderBy("so_far", "place").first()["place"]


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    most: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Take ``share`` times all words of ``docs``, from the sources by weight.

    ``weights`` has a row (source, weight) per source. No document is taken more than ``most`` times.
    Returns per document: ``doc_id``, its ``source`` and ``size`` in words, the source's
    ``source_size`` and ``target``, and ``taken``, the words of the document in the mix.
    """
    doc_id, source = F.col(id_column).alias("doc_id"), F.col(source_column).alias("source")
    sizes = docs.select(doc_id, source, word_count(F.col(text_column)).alias("size"), F.xxhash64(F.lit(seed), id_column).alias("order"))
    sizes = saved(sizes, "mix_sizes")
    weights = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    sources = saved(sources.fillna(0.0, ["weight"]), "mix_sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    budget = min(share, most) * total
    level = fill_level(sources.where("weight > 0"), budget, most)
    target = F.least(F.col("source_size") * float(most), F.when(F.col("weight") > 0, F.col("weight") * level).otherwise(0.0))
    sources = sources.select(F.col("source").alias("_source"), "source_size", "weight", target.alias("target"))

    queued = running_sums(sizes).join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    queued = saved(queued, "mix_queues")

    def place(turn: Column | int) -> Column:
        finish = (F.lit(turn) * F.col("source_size") + F.col("handed")) / F.col("weight")
        return F.struct(finish.alias("finish"), "order", "doc_id", "source", "size")

    waiting = queued.where("weight > 0 AND size > 0")
    turns = waiting.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
    cut = first_beyond(turns.select(place(F.col("turn")).alias("place"), "size"), budget)
    if cut is None:
        times = F.lit(most)
    else:
        limit = F.struct(*[F.lit(v).cast(t).alias(n) for n, v, t in zip(cut.__fields__, cut, ["double", "bigint", sizes.schema["doc_id"].dataType, sizes.schema["source"].dataType, "bigint"], strict=True)])
        times = sum((F.when(place(turn) < limit, 1).otherwise(0) for turn in range(most)), F.lit(0))
    taken = F.when((F.col("weight") > 0) & (F.col("size") > 0), F.col("size") * times).otherwise(0).cast("bigint")
    return queued.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def repeating_weights(docs: DataFrame, weights: tuple[float, ...], source_column: str = "source") -> DataFrame:
    """(source, weight): the sources in order (null last) with ``weights`` dealt to them in turn."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"))


def mixing_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to one and a half times their words, their sources weighted 5, 2 and 1 in turn."""
    docs = read(spark, folder, "documents")
    return mix_sources(docs, repeating_weights(docs, (5.0, 2.0, 1.0)))
