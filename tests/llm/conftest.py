"""Fixtures for the LLM training data operator tests."""

import os
from pathlib import Path

import pytest

from tallymill.llm import bundles


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def small_bundles(monkeypatch):
    """Lower the batch size so a small corpus splits into many batches, like a large one."""
    monkeypatch.setattr(bundles, "BUNDLE_BYTES", 4000)
