"""Byte-pair encoding and decoding of whole documents. Rows are processed independently, without a shuffle."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import bounded_slices
from strata.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    map_batches,
    apply_text_udf,
    struct_array,
)
from strata.llm.texts import Texts
from strata.llm.vocabulary import check_definition, load_vocabulary

MAX_DEFINITION_BYTES = 64 << 20
ENCODING_BLOCK_BYTES = 2 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer_definition(
    spark: SparkSession, tokenizer: str, lossless: bool = False
) -> Broadcast:
    """Validate a tokenizer file and broadcast its contents, so executors do not need a local copy.

    If ``lossless`` is set, reject vocabularies whose tokens do not preserve the input bytes.
    """
    path = Path(tokenizer)
    if path.stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{tokenizer} is larger than {MAX_DEFINITION_BYTES} bytes.")
    definition = path.read_text(encoding="utf-8")
    if not check_definition(json.loads(definition)) and lossless:
        raise ValueError(
            f"{tokenizer} changes the text that it encodes; a byte-level vocabulary is needed."
        )
    return spark.sparkContext.broadcast(definition)


def encode(docs_df: DataFrame, tokenizer: str, with_decoded: bool = False) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, the token ``ids`` and optionally the ``decoded`` text.

    Token ids match the output of the ``tokenizers`` library for the JSON file ``tokenizer``. Special tokens are
    not added, but any that appear literally in the text map to their ids. Null or empty text produces no ids.
    Document ids pass through unchanged, including nulls and duplicates, and other columns are ignored. Pairs
    of equal rank are merged leftmost first. Memory usage is proportional to document length.
    """
    definition = broadcast_tokenizer_definition(docs_df.sparkSession, tokenizer)

    def encode_block(texts: Texts) -> pa.StructArray:
        vocabulary = load_vocabulary(definition.value)
        ids = vocabulary.encode(texts)
        return struct_array(
            {"ids": ids, "decoded": vocabulary.decode(ids)}
            if with_decoded
            else {"ids": ids}
        )

    output_schema = (
        "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    )
    encoded = apply_text_udf(
        encode_block, output_schema, F.col("text"), block_bytes=ENCODING_BLOCK_BYTES
    )
    return docs_df.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode rows of ``doc_id`` and token ``ids`` into ``doc_id`` and ``text``.

    Special tokens are kept in the output. A null list decodes to an empty string; null or unknown ids are skipped.
    """
    definition = broadcast_tokenizer_definition(encoded_df.sparkSession, tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vocabulary = load_vocabulary(definition.value)
            for row_slice in bounded_slices(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), BLOCK_BYTES
            ):
                yield {
                    "doc_id": batch["doc_id"][row_slice],
                    "text": vocabulary.decode(batch["ids"][row_slice]),
                }

    return map_batches(
        encoded_df.select("doc_id", "ids"), decode_batches, "doc_id long, text string"
    )
