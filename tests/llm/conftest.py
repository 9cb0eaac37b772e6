"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from screenmart.llm.queries import load_training_tokenizer
from screenmart.llm.tokenizing import get_tokenizer_path
from tests.llm.made_up import Doc, make_edge_case_documents, table


@pytest.fixture(scope="session")
def odd_docs():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_table(strained, odd_docs):
    return table(strained, odd_docs)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def sample_docs(small_tables):
    rows = pq.read_table(
        f"{small_tables}/documents.parquet", columns=list(Doc._fields)
    ).to_pylist()
    return [Doc(**row) for row in rows]


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_training_tokenizer(spark)


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that computes a text's expected token ids directly with the tokenizers library."""
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]
