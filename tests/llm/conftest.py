"""Helpers of the corpus tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Folder of the public vocabularies."""
    return os.environ["TOKENIZER_DIR"]
