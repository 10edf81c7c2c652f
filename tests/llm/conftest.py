"""Shared tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from starloom.llm.queries import WORD_VOCABULARY
from starloom.llm.tokens import DocumentEncoder, vocabulary_path


@pytest.fixture(scope="session")
def encoder(spark) -> DocumentEncoder:
    return DocumentEncoder.from_file(spark, vocabulary_path(WORD_VOCABULARY), end_id=2)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that calls `tokenizers` directly and appends an EOS token ID."""
    tokenizer = Tokenizer.from_file(str(vocabulary_path(WORD_VOCABULARY)))

    def encode(text: str | None, end_id: int = 2) -> list[int]:
        return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]

    return encode
