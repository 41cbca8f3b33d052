from __future__ import annotations

import pytest

from tests.conftest import data_dir

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


def table(spark, folder: str, name: str):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents(spark, texts, ids=None, sources=None):
    """A table of documents from texts made up for the test."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in zip(ids, texts, sources or ["web"] * len(texts))]
    return spark.createDataFrame(rows, DOCUMENT)
