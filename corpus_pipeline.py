"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes a session, the previous stage's output and the input directory. Stage output is checkpointed
as Parquet under ``spark.checkpoint.dir``, so losing an executor does not recompute earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe
from strata.llm.decontamination import drop_contaminated
from strata.llm.frames import ScratchStorage
from strata.llm.near_dedup import drop_near_duplicates
from strata.llm.queries import WORD_VOCABULARY, read_table
from strata.llm.repetition import drop_repetitive
from strata.llm.substring_dedup import remove_repeated_substrings


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including null and empty ones."""
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings seen earlier in the corpus, drop documents left empty, and recompute ``n_chars``."""
    deduplicated_df = remove_repeated_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, token ``ids`` and ``n_tokens``. Null or empty text has no tokens."""
    encoded_df = bpe.encode(docs, bpe.resolve_tokenizer_path(WORD_VOCABULARY))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each checkpoint is deleted once the next one is written."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchStorage(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = scratch.finish(stage(spark, docs, sf_dir), name)
    return docs
