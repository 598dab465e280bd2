from functools import cache

import pytest
from tokenizers import Tokenizer

from tablecare.llm.tokenizing import TokenizerFile
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile.read()


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a reference encoder that tokenizes the full text in one call, without this library's optimizations."""
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    return cache(
        lambda text: reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
