"""Synthetic test documents and edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import create_local_df

Doc = tuple[int | None, str | None]

# Column names used by the operators, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "measures",
        "kept",
        "n_words",
        "found",
        "spans",
        "digest",
        "earlier",
        "place",
        "class_id",
        "node",
    ),
    *(
        "cut",
        "doc",
        "variant",
        "edges",
        "start",
        "data",
        "ids",
        "encoded",
        "n_bytes",
        "score",
        "label",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdgklmnrst", k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def make_edge_case_docs(long_words: int = 20_000) -> list[Doc]:
    """Return documents covering null, empty and very long text, null and duplicate IDs, and duplicate rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t"),
        (None, generate_text(9004, 40)),
        (None, None),
        (9005, generate_text(9005, 40)),
        (9005, generate_text(9005, 40)),
        (9005, generate_text(9006, 40)),
        (-7, "Größe 😀 東京 " + generate_text(9007, 30)),
        (9008, generate_text(9008, long_words)),
    ]


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of documents with a column for each of ``CONFLICTING_COLUMN_NAMES``."""
    df = create_local_df(spark, docs, "doc_id long, text string").repartition(
        partitions
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_doc_rows(docs: Iterable[Doc]) -> list[dict]:
    """Return the rows that ``make_docs_df`` produces for these documents, as dicts."""
    return [
        {"doc_id": doc_id, "text": text}
        | {name: name for name in CONFLICTING_COLUMN_NAMES}
        for doc_id, text in docs
    ]


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
