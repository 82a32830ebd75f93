"""Mixing sources to target weights along a training curriculum.

Each source has a weight, which fixes how many words it gives to the whole mix,
and a curriculum, which says how its share moves while training goes on. The
curriculum is integrated to a cumulative demand for words; each document lies
at some depth of its source, and the time at which the demand reaches that
depth is its training position. Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.llm.words import identified, text_or_empty, word_count
from dockwatch.sources.storage import new_run_dir

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Relative rates at equally spaced times from start to end of training, in the same order, repeating.
CURRICULUM = ((1.0, 1.0, 1.0), (0.5, 1.0, 1.5), (1.5, 1.0, 0.5))
#: A source gives at most so many times its own words.
MAX_REPEATS = 3
#: Hash ranges per source within which documents are laid in order, so that no task lays a whole source.
RANGES = 4096


def _segments(rates: Sequence[float]) -> Column:
    """The curve as an array of pieces: time t, demand reached c, rate r there and rate's slope, over a total of 1."""
    step = 1 / (len(rates) - 1)
    total = sum((a + b) / 2 * step for a, b in zip(rates, rates[1:]))
    pieces, reached = [], 0.0
    for i, (a, b) in enumerate(zip(rates, rates[1:])):
        values = {"t": i * step, "c": reached, "r": a / total, "slope": (b - a) / total / step}
        pieces.append(F.struct(*(F.lit(float(v)).alias(k) for k, v in values.items())))
        reached += (a + b) / 2 * step / total
    return F.array(*pieces)


def _time_of(demand: Column, curve: Column) -> Column:
    """When the cumulative demand reaches ``demand`` (0 to 1): the root of the last piece that begins below it."""
    piece = F.element_at(F.filter(curve, lambda p: p["c"] <= demand), -1)
    missing = demand - piece["c"]
    root = F.sqrt(F.greatest(F.lit(0.0), piece["r"] * piece["r"] + 2 * piece["slope"] * missing))
    return F.least(F.lit(1.0), piece["t"] + F.when(missing > 0, 2 * missing / (piece["r"] + root)).otherwise(0.0))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source (``source``, ``source_size``): its place in the order of names, and the words it gives (``target``).

    All words are shared out by weight. A source stops at ``max_repeats`` times
    its size, and the others share its excess. In the order of that limit over
    weight, the sources that stop come first, so one running sum finds them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    limit = max_repeats * F.col("source_size").cast("double")
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ranked = sizes.withColumn("place", place).withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
    found = F.first(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")), ignorenulls=True).over(whole)
    target = F.least("limit", F.coalesce(found * F.col("weight"), F.col("limit")))
    return ranked.select("source", "source_size", "place", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, curriculum: Sequence[Sequence[float]] = CURRICULUM, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per row of ``docs``, in training order: doc_id, text_key, source, size, source_size, target, taken and positions.

    ``positions`` are the times from 0 to 1 at which the document is read, once
    for each copy taken; ``taken`` is its words times its copies. Documents are
    taken whole, in the order of a hash, round and round until the source's
    target is met, so a source misses it by at most half a document. Documents
    that aren't taken come last, with no position. Null text has no words; a
    null source is a source of its own, last in order. Repeated rows count each;
    further columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "source-mixing")
    slim = identified(docs, "source").select("doc_id", "text_key", "source", word_count(F.col("text")).alias("size"))
    slim.withColumn("at", F.xxhash64("doc_id", "text_key")).write.parquet(folder)  # texts are read once
    sized = spark.read.parquet(folder).withColumn("range", F.floor((F.col("at") / 2.0**64 + 0.5) * RANGES).cast("int"))

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_repeats)
    curves = F.array(*map(_segments, curriculum))
    begins = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    plan = ranges.withColumn("begins", begins).withColumnRenamed("source", "s").join(sources, F.col("s").eqNullSafe(F.col("source"))).select(
        F.col("source").alias("of"), F.col("range").alias("within"), "begins", "source_size", "target",
        F.element_at(curves, (F.col("place") % len(curriculum) + 1).cast("int")).alias("curve"),
    )
    laid = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("within")))
    ordered = Window.partitionBy("source", "range").orderBy("at", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("begins") + F.sum("size").over(ordered) - F.col("size") / 2
    copies = F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")))).otherwise(0).cast("int")
    times = F.transform(
        F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>")),
        lambda k: _time_of((k * F.col("source_size") + F.col("middle")) / F.col("target"), F.col("curve")),
    )
    return (
        laid.withColumn("middle", middle).withColumn("copies", copies).withColumn("positions", times)
        .select("doc_id", "text_key", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "positions")
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
    )


def training_rows(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` once for every copy taken, with all its columns and a ``position``, in training order.

    A column named ``position`` in ``docs`` is replaced. Repeated rows that share
    id and text are one document here.
    """
    mixed = mix_sources(docs, **settings).where("taken > 0").dropDuplicates(["doc_id", "text_key"])
    times = mixed.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.explode("positions").alias("time"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").alias("doc"), F.xxhash64(text_or_empty()).alias("text_key"))
    joined = rows.join(times, F.col("doc").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "position"]
    return joined.orderBy("time", "doc").select(*kept, F.col("time").alias("position"))
