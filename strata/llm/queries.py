"""Predefined queries that each apply one operator to a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Long outputs are reduced to digests, so that two runs can be
compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe
from strata.llm.chat_trees import build_prefix_trees, decode_conversations
from strata.llm.decontamination import find_contamination
from strata.llm.near_dedup import cluster_near_duplicates
from strata.llm.page_archives import read_page_payloads, page_records
from strata.llm.quality_model import fit_quality_model
from strata.llm.repetition import measure_repetition
from strata.llm.substring_dedup import find_repeated_substrings
from strata.llm.token_counts import count_tokens
from strata.llm.toxicity_model import fit_toxicity_model
from strata.llm.warc_source import write_archives
from strata.session import scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 512
FOLDS, HELD_OUT_FOLD = 4, 2
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a factorisation machine trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality"), metadata=["n_chars"]
    )
    return _with_prediction(model.score(docs), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a subword model trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _with_prediction(model.score(docs), TOXICITY_THRESHOLD)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, deduplicating large payloads, then read back each page's payload metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = scratch_folder(spark, "archives")
    write_archives(page_records(pages), archive_dir)
    return read_page_payloads(spark, archive_dir)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that occur earlier in the corpus."""
    return find_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _sha256(F.col("kept")).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(
            F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the word vocabulary, returning its token count and digests."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, bpe.resolve_tokenizer_path(WORD_VOCABULARY), with_decoded=True
    ).select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for the token count and the digests of ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    ]


def repetition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return measure_repetition(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's byte-level tokens and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        bpe.resolve_tokenizer_path(BYTE_VOCABULARY),
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_chunks"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Encode turns as prefix trees, decode the tokens back into conversations, and compute their digests."""
    tokenizer_path = bpe.resolve_tokenizer_path(BYTE_VOCABULARY)
    decoded = decode_conversations(
        build_prefix_trees(conversations, tokenizer_path), tokenizer_path
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return decoded.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        _sha256(F.col("loss_text")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
