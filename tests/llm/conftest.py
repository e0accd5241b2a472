"""Fixtures for operators that tokenize text."""

import pytest
from tokenizers import Tokenizer

from tests.llm.support import tokenizer_path
from tidemill.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Reference encoder that gets a document's token ids directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
