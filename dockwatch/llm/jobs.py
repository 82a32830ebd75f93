"""The text-preparation operators applied to a table folder with production settings.

Each job takes ``(spark, tables)``, reads the whole ``documents`` table (and
``labels`` or ``benchmark`` where it needs them) and returns one DataFrame.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm import (
    centroids,
    decontamination,
    line_dedup,
    line_rules,
    personal_data,
    quality_classifier,
    repeated_passages,
    secret_scan,
    simhash,
    source_mixing,
    token_counts,
    token_files,
    whitening,
)
from dockwatch.sources.storage import new_run_dir
from dockwatch.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
#: The tokenizer of binary token files, which drops white space.
WORD_TOKENIZER = "word_bpe_49k.json"


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, tables, "documents"))


def document_token_counts(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document; the tokenizer file is taken from TOKENIZER_DIR where none is given."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts.count_tokens(read_table(spark, tables, "documents"), path)


def line_rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Quality rules on every document and its host's common lines."""
    return line_rules.apply_line_rules(read_table(spark, tables, "documents")).drop("kept_text")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.find_benchmark_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that stand elsewhere too."""
    return repeated_passages.remove_repeated_passages(read_table(spark, tables, "documents")).drop("kept_text")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often and when the training mix reads every document."""
    return source_mixing.mix_sources(read_table(spark, tables, "documents")).drop("text_key")


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, tables, "documents")
    return quality_classifier.score_quality(docs, quality_classifier.train_quality(docs, read_table(spark, tables, "labels")))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan_secrets(read_table(spark, tables, "documents"))


def line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without lines that nearly repeat an earlier one."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables, "documents")).select("doc_id", "n_lines", "n_removed", F.col("text").alias("kept_text"))


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's whitened coordinates on the sixteen axes of greatest variance."""
    return whitening.whitened_components(whitening.whiten(read_table(spark, tables, "embeddings")))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding and its distance to the centroid."""
    return centroids.cluster_embeddings(read_table(spark, tables, "embeddings"))


def document_token_ids(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of every document to binary files and read them back: place, length and checksum of each."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    docs, folder = read_table(spark, tables, "documents"), posixpath.join(new_run_dir(spark, "token-ids"), "files")
    token_files.write_token_files(docs, path, folder)
    written = token_files.read_token_files(spark, folder, docs.schema["doc_id"].dataType.simpleString())
    return written.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
