"""Removes lines that say nearly the same as an earlier line, by an exact set-similarity join.

A line is the set of its words. With its words in order of rarity, two lines
above the similarity share one of their first few words, so only lines with such
a word in common are compared. Their lengths, the places of the shared word and a
bitmap of all words bound how much more they can share; what is left is compared
word by word. Built-in functions only.

Equal lines are folded into one before the join. Among many variants of one line
all pairs would match, but one earlier match is enough: behind each of its words,
a line is first held against the earliest line and the one just before it, and
only if neither may match against all earlier ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.llm.words import identified, text_or_empty, words
from dockwatch.sources.storage import new_run_dir, remove_tree

#: Least Jaccard similarity, in percent.
MIN_PERCENT = 80
#: Word frequencies are counted by hash range. Words that share one only lose some of their order.
FREQUENCY_RANGES = 65_536
#: Up to so many rows of one or two numbers are sent to every task; beyond, both sides are shuffled.
BROADCAST_ROWS = 1_000_000

#: Entries are joined in so many parts by token, so that the disk holds one part of them at a time.
TOKEN_PARTS = 4

SET = ("key", "bits")


def _small_side(rows: DataFrame) -> DataFrame:
    """``rows``, marked to be sent to every task if they are few enough."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def _rarity(texts: DataFrame) -> Column:
    """The place of each hash range of words, rarest first, as a constant array."""
    counts = (
        texts.select(F.explode(words(F.col("text"))).alias("word"))
        .groupBy(F.shiftrightunsigned(F.xxhash64("word"), 48).alias("id")).agg(F.count("*").alias("n"))
    )
    every = texts.sparkSession.range(FREQUENCY_RANGES).join(counts, "id", "left").select(F.coalesce("n", F.lit(0)).alias("n"), "id")
    placed = F.transform(F.sort_array(F.collect_list(F.struct("n", "id"))), lambda x, place: F.struct(x["id"], place.alias("place")))
    (places,) = every.agg(F.array_join(F.transform(F.sort_array(placed), lambda x: x["place"]), ",")).first()
    return F.split(F.lit(places), ",").cast("array<int>")


def text_lines(texts: DataFrame) -> DataFrame:
    """One row for each line with a word: doc_id, text_key, line_no, line."""
    lines = texts.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.btrim("line", F.lit(" \t\n\x0b\f\r")) != "")


def line_tokens(rarity: Column) -> Column:
    """The set of the words of ``line`` as sorted tokens.

    A token is a word's hash whose first 16 bits, the hash range, are replaced by
    the range's place, so the order of tokens is the order of rarity.
    """
    place = lambda h: (F.get(rarity, F.shiftrightunsigned(h, 48).cast("int")) - FREQUENCY_RANGES // 2).cast("long")
    token = lambda h: F.shiftleft(place(h), 48).bitwiseOR(h.bitwiseAND((1 << 48) - 1))
    return F.sort_array(F.array_distinct(F.transform(words(F.col("line")), lambda w: token(F.xxhash64(w)))))


def _signatures(lines: DataFrame, percent: int) -> DataFrame:
    """From ``tokens``: the set's identity ``key``, its size ``n``, two bitmaps, and the ``prefix`` that a similar set must meet.

    The bitmaps have the parity of the number of tokens for each value of their
    last seven bits, so they differ in no more bits than two sets in tokens.
    """
    n = F.size("tokens")
    length = n - F.ceil(n * percent / 100).cast("int") + 1
    bit = lambda t: F.call_function("shiftleft", F.lit(1).cast("long"), t.bitwiseAND(63).cast("int"))
    bitmap = lambda half: F.aggregate("tokens", F.lit(0).cast("long"), lambda bits, t: F.when(t.bitwiseAND(64) == half, bits.bitwiseXOR(bit(t))).otherwise(bits))
    return lines.select(
        "doc_id", "text_key", "line_no", n.alias("n"), F.xxhash64("tokens").alias("key"), bitmap(0).alias("bits"), bitmap(64).alias("more_bits"),
        F.transform(F.slice("tokens", 1, length), lambda t: t.bitwiseAND(0x7FFFFFFF).cast("int")).alias("prefix"),
    )


def _pair() -> list[Column]:
    return [F.col("a.key").alias("key"), F.col("a.bits").alias("bits"), F.col("b.key").alias("other_key"), F.col("b.bits").alias("other_bits")]


def _earlier(a: str, b: str) -> Column:
    return F.struct(f"{a}.doc_id", f"{a}.line_no", f"{a}.key") < F.struct(f"{b}.doc_id", f"{b}.line_no", f"{b}.key")


def _may_match(a: str, b: str, percent: int) -> Column:
    """Length, positional and bitmap filters on two sets that share the token at place ``pos`` of each."""
    of = lambda side, name: F.col(f"{side}.{name}")
    n, m, i, k = of(a, "n"), of(b, "n"), of(a, "pos"), of(b, "pos")
    differing = sum(F.bit_count(of(a, bits).bitwiseXOR(of(b, bits))) for bits in ("bits", "more_bits"))
    shared = F.least(n, m, F.least(i, k) + F.least(n - i, m - k), (n + m - differing) / 2)
    return (100 + percent) * shared >= percent * (n + m)


def _others(entries: DataFrame) -> DataFrame:
    return entries.select(F.col("token").alias("of"), F.col("entry").alias("b"))


def _behind(percent: int) -> Column:
    """Joins an entry ``a`` with the earlier ones of ``_others`` that have its token and may match."""
    return (F.col("token") == F.col("of")) & _earlier("b", "a") & _may_match("a", "b", percent)


def _write_pairs(entries: DataFrame, path: str, percent: int) -> None:
    """Write the pairs of sets that share a token of ``entries`` and may match; ``easy`` marks those with the first or last line before."""
    spark, table, files = entries.sparkSession, f"line_dedup_{uuid.uuid4().hex}", new_run_dir(entries.sparkSession, "line-dedup-entries")
    # Bucketed by token, so that the window and both sides of the join read it without moving it again.
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        entries.repartition(n_buckets, "token").write.bucketBy(n_buckets, "token").option("path", files).saveAsTable(table)
        placed = spark.table(table)
        order = Window.partitionBy("token").orderBy("entry.doc_id", "entry.line_no", "entry.key")
        near = placed.select("token", F.col("entry").alias("a"), F.first("entry").over(order).alias("first"), F.lag("entry").over(order).alias("last"))
        to_first, to_last = (F.coalesce((F.col("a.key") != F.col(f"{b}.key")) & _may_match("a", b, percent), F.lit(False)) for b in ("first", "last"))
        near = near.withColumn("to_first", to_first).withColumn("to_last", to_last)
        easy = near.where("to_first or to_last").select("a", F.when(F.col("to_first"), F.col("first")).otherwise(F.col("last")).alias("b"))
        hard = near.where("not to_first and not to_last").select("token", "a").join(_others(placed), _behind(percent)).select("a", "b")
        easy.withColumn("easy", F.lit(True)).unionByName(hard.withColumn("easy", F.lit(False))).select(*_pair(), "easy").distinct().write.parquet(path)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        remove_tree(spark, files)


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, rarity: Column, percent: int) -> DataFrame:
    """Of the pairs (key, bits, other_key, other_bits), the sets (key, bits) whose Jaccard similarity is high enough."""
    wanted = pairs.select(*SET).unionByName(pairs.select(F.col("other_key").alias("key"), F.col("other_bits").alias("bits"))).distinct()
    places = sets.join(wanted, list(SET), "left_semi").select(*SET, F.col("doc_id").alias("id"), F.col("text_key").alias("of_text"), F.col("line_no").alias("no"))
    here = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("of_text")) & (F.col("line_no") == F.col("no"))
    lines = text_lines(texts).join(_small_side(places), here).dropDuplicates(list(SET))
    tokens = lines.select(*SET, line_tokens(rarity).alias("tokens"))
    others = tokens.select(F.col("key").alias("other_key"), F.col("bits").alias("other_bits"), F.col("tokens").alias("other_tokens"))
    shared = F.size(F.array_intersect("tokens", "other_tokens"))
    similar = (100 + percent) * shared >= percent * (F.size("tokens") + F.size("other_tokens"))
    return pairs.join(tokens, list(SET)).join(others, ["other_key", "other_bits"]).where(similar).select(*SET).distinct()


def repeated_lines(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Lines (doc_id, text_key, line_no) with an earlier line whose words have a Jaccard similarity of ``percent`` or more.

    Earlier means a smaller doc_id (null first), or a smaller number in the same document.
    """
    spark = docs.sparkSession
    folder, texts = new_run_dir(spark, "line-dedup"), identified(docs)
    rarity = _rarity(texts)
    tokens = text_lines(texts).select("doc_id", "text_key", "line_no", line_tokens(rarity).alias("tokens"))
    _signatures(tokens, percent).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    order = F.struct("doc_id", "line_no", "text_key")
    first = lines.groupBy(*SET).agg(F.min(F.struct(order.alias("at"), "n", "more_bits", "prefix")).alias("first"))
    first.select(*SET, "first.at.*", "first.n", "first.more_bits", "first.prefix").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    entries = sets.select(*SET, "more_bits", "n", "doc_id", "line_no", F.posexplode("prefix").alias("pos", "token"))
    entries = entries.select("token", F.struct(*SET, "more_bits", "n", "doc_id", "line_no", "pos").alias("entry"))
    for part in range(TOKEN_PARTS):
        _write_pairs(entries.where(F.pmod("token", F.lit(TOKEN_PARTS)) == part), f"{folder}/pairs/part={part}", percent)
    spark.read.parquet(f"{folder}/pairs").drop("part").distinct().write.parquet(f"{folder}/all_pairs")
    pairs = spark.read.parquet(f"{folder}/all_pairs")
    _verified(pairs.drop("easy"), sets, texts, rarity, percent).write.parquet(f"{folder}/matched")
    matched = spark.read.parquet(f"{folder}/matched")

    # Lines whose likely match failed are few; they are compared with all earlier lines now.
    failed = pairs.where("easy").select(*SET).distinct().join(matched, list(SET), "left_anti").select(F.col("key").alias("k"), F.col("bits").alias("b"))
    again = entries.join(_small_side(failed), (F.col("entry.key") == F.col("k")) & (F.col("entry.bits") == F.col("b")), "left_semi")
    again.select("token", F.col("entry").alias("a")).write.parquet(f"{folder}/again")
    _small_side(spark.read.parquet(f"{folder}/again")).join(_others(entries), _behind(percent)).select(*_pair()).distinct().write.parquet(f"{folder}/late")
    late = _verified(spark.read.parquet(f"{folder}/late"), sets, texts, rarity, percent)

    similar = matched.unionByName(late).distinct().withColumn("similar", F.lit(True))
    state = sets.select(*SET, order.alias("at")).join(similar, list(SET), "left")
    return lines.join(state, list(SET)).where(F.col("similar").isNotNull() | (order != F.col("at"))).select("doc_id", "text_key", "line_no").distinct()


def remove_repeated_lines(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs``, with all their columns, less the lines that nearly repeat an earlier one.

    Adds ``n_lines``, the lines with a word, and ``n_removed``; columns of these
    names are replaced. Whether a line goes depends on the input alone, not on
    what else goes. Lines without a word stay. Null text stays null. Rows that
    share id and text are one document. No rows give no rows.
    """
    gone = repeated_lines(docs, percent).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("of_text")).agg(F.collect_list("line_no").alias("gone"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(row, F.col("doc_id").alias("doc"), F.xxhash64(text_or_empty()).alias("text_key"))
    joined = rows.join(gone, F.col("doc").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("of_text")), "left")
    lines = F.split("row.text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("gone", i)), "\n")
    with_word = F.size(F.filter(lines, lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != ""))
    new = {
        "text": F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept),
        "n_lines": F.greatest(with_word, F.lit(0)), "n_removed": F.greatest(F.size("gone"), F.lit(0)),
    }
    names = [*docs.columns, *(name for name in new if name not in docs.columns)]
    return joined.select(*(new.get(name, F.col(f"row.`{name}`")).alias(name) for name in names))
