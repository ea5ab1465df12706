"""Fixtures for the corpus operators."""

from functools import partial

import pytest

from riskloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from riskloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm import corpora


@pytest.fixture
def documents(table):
    """Return a factory that builds a DataFrame from ``(doc_id, text, source)`` tuples."""
    return partial(table, schema=corpora.DOCUMENT_SCHEMA)


@pytest.fixture
def awkward_documents(documents):
    return corpora.with_conflicting_columns(documents(corpora.awkward()))


@pytest.fixture(params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_path(request) -> str:
    return resolve_tokenizer_path(request.param)
