"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from musterbook.llm.queries import TOKENIZER
from musterbook.llm.tokens import resolve_vocabulary_path
from tests.llm.made_up import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    documents(spark, EDGE_CASE_ROWS, clashing=True).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that gets a document's token IDs directly from the tokenizer."""
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
