"""Shared tokenizer fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from stakewatch.llm.tokenizer import DEFAULT_FILE_NAME, WordTokenizer


@pytest.fixture(scope="session")
def tokenizer(spark) -> WordTokenizer:
    return WordTokenizer(spark)


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE_NAME))
    )
