"""Shared fixtures for the text operator tests."""

import pytest
from tokenizers import Tokenizer

from geoevents.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from geoevents.llm.tokenizer_files import tokenizer_path
from tests.support import data_dir


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
