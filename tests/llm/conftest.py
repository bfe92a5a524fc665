"""Small document tables for the tests of the training-data operations."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, words string, size long, id string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, numbered from 0; the extra columns carry
    names that the operators use themselves."""

    def build(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, "w", 7, "x") for i, t in zip(ids, texts, strict=True)], SCHEMA)

    return build


def prose(seed: int, n: int) -> str:
    """`n` words that no other seed gives (made up for the tests)."""
    return " ".join(f"w{seed}x{i}" for i in range(n))
