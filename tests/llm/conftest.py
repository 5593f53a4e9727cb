"""Fixtures for the vocabulary files in the directory set by the TOKENIZER_DIR environment variable."""

import os
from pathlib import Path

import pytest

from flickfactor.llm.lattice import Vocabulary
from flickfactor.llm.queries import SENTENCEPIECE_FILE


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir: Path) -> Vocabulary:
    return Vocabulary.load(str(tokenizer_dir / SENTENCEPIECE_FILE))
