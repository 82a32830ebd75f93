"""Quality rules on documents and on the lines they share with others of their host.

A menu, footer or licence line stands in a large part of a host's documents.
Such lines are found by counting, per host, the distinct texts that hold each
normalised line. They are removed from the text. A document that loses most of
its words with them has little text of its own and is rejected. Built-in
functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.words import identified, words
from dockwatch.sources.storage import new_run_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is boilerplate in a host when more texts than this, and a larger share of them than this, hold it.
MAX_TEXTS, MAX_SHARE = 20, 0.05
#: Above this many texts a line is boilerplate whatever its share: a large host has a footer for each language and section.
COMMON_TEXTS = 200
#: A document is rejected when boilerplate leaves it less than this share of its words.
MIN_OWN_SHARE = 0.3


def _rest(array: str) -> Column:
    """The array without its first element."""
    return F.slice(array, 2, F.greatest(F.size(array), F.lit(1)))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words covered by 3-word windows that stand twice or more in ``tokens``.

    Windows are sorted by hash, so equal ones are neighbours. The positions of
    those, sorted back, each add the words up to the next one, three at most.
    """
    window = lambda i: F.struct(F.xxhash64(*(F.get("tokens", i + k) for k in range(3))).alias("h"), i.alias("i"))
    starts = F.when(F.size("tokens") > 3, F.sequence(F.lit(0), F.size("tokens") - 3)).otherwise(F.array().cast("array<int>"))
    equal = F.zip_with("windows", _rest("windows"), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    covered = F.zip_with("at", _rest("at"), lambda i, after: F.least(F.lit(3), F.coalesce(after - i, F.lit(3))))
    return (
        rows.withColumn("windows", F.sort_array(F.transform(starts, window)))
        .withColumn("at", F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal)))))
        .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0), lambda total, n: total + n).cast("long"))
        .drop("windows", "at")
    )


def document_measures(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text_key, host, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    rows = identified(docs, F.col("source").alias("host")).withColumn("tokens", words(F.col("text"))).withColumn("lines", lines)
    n_words, n_repeated = F.size("tokens").cast("long"), F.col("n_repeat_words")
    return with_repeated_words(rows).select(
        "doc_id",
        "text_key",
        "host",
        "text",
        n_words.alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        ((n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)).alias("base_failed"),
    )


def host_lines(docs: DataFrame) -> DataFrame:
    """One row for each line with a word in each document: host, at (its place in the text), line (a hash) and line_words.

    Lines are compared by their words in lower case.
    """
    raw = F.posexplode(F.split(F.lower("text"), "\n")).alias("at", "raw")
    lines = identified(docs, F.col("source").alias("host")).select("doc_id", "text_key", "host", raw)
    return lines.where(F.btrim("raw", F.lit(" \t\n\x0b\f\r")) != "").select("doc_id", "text_key", "host", "at", words(F.col("raw")).alias("line_tokens")).select(
        "doc_id", "text_key", "host", "at", F.xxhash64("line_tokens").alias("line"), F.size("line_tokens").alias("line_words"),
    )


def boilerplate(lines: DataFrame, max_texts: int = MAX_TEXTS, max_share: float = MAX_SHARE, common_texts: int = COMMON_TEXTS) -> DataFrame:
    """Of ``host_lines``, those (host, line) that more than ``max_texts`` texts and ``max_share`` of the texts of a host hold.

    More than ``common_texts`` texts suffice whatever their share. Copies of one
    text count once.
    """
    texts = lines.groupBy("host").agg(F.count_distinct("text_key").alias("n_texts"))
    holding = lines.groupBy("host", "line").agg(F.count_distinct("text_key").alias("n_holding")).where(F.col("n_holding") > max_texts)
    found = holding.join(texts.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
    return found.where((F.col("n_holding") > max_share * F.col("n_texts")) | (F.col("n_holding") > common_texts)).select("host", "line")


def _without_lines(places: Column) -> Column:
    """``text`` without the lines at ``places``, from its array ``text_lines``; null places remove nothing."""
    left = F.array_except(F.sequence(F.lit(0), F.size("text_lines") - 1), places)
    return F.when(places.isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("text_lines", i)), "\n"))


def apply_line_rules(
    docs: DataFrame, max_texts: int = MAX_TEXTS, max_share: float = MAX_SHARE, min_own_share: float = MIN_OWN_SHARE, common_texts: int = COMMON_TEXTS
) -> DataFrame:
    """Per row of ``docs``: doc_id, its measures, base_failed, kept, boilerplate_words and kept_text.

    ``kept_text`` is the text without its host's boilerplate, of rejected
    documents too; the measures are those of the whole text.
    ``kept`` is false where the base rules fail or where boilerplate leaves less
    than ``min_own_share`` of the words. Null text counts as empty and fails; a
    null source is a host of its own. Repeated rows each give a row with the
    same result; further columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "host-lines")
    host_lines(docs).write.parquet(folder)  # a few numbers a line, so that texts are split once
    lines = spark.read.parquet(folder)
    common = boilerplate(lines, max_texts, max_share, common_texts).select(F.col("host").alias("in_host"), F.col("line").alias("common"))
    held = lines.join(common, F.col("host").eqNullSafe(F.col("in_host")) & (F.col("line") == F.col("common")))
    lost = held.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.col("host").alias("of")).agg(
        F.collect_set(F.struct("at", "line_words")).alias("lost")  # a set, so that repeated rows count once
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")) & F.col("host").eqNullSafe(F.col("of"))
    lost_words = F.coalesce(F.aggregate("lost", F.lit(0).cast("long"), lambda total, line: total + line["line_words"]), F.lit(0))
    rows = document_measures(docs).join(lost, same, "left").withColumn("boilerplate_words", lost_words).withColumn("text_lines", F.split("text", "\n"))
    own = F.col("n_words") - F.col("boilerplate_words") >= min_own_share * F.col("n_words")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & own).alias("kept"), "boilerplate_words",
        _without_lines(F.col("lost.at")).alias("kept_text"),
    )
