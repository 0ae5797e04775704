import pytest

from strata.llm.bpe import resolve_tokenizer_path
from strata.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(WORD_VOCABULARY)


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that groups and blocks span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
