"""Fixtures for the stored corpus and for building small document DataFrames inline."""

import os
import pickle
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import DOCS_SCHEMA


@pytest.fixture(scope="session")
def corpus_dir(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents DataFrame from strings or row dicts. ``doc_id`` defaults to the row index."""

    def build(rows, partitions=3):
        rows = (row if isinstance(row, dict) else {"text": row} for row in rows)
        rows = [
            {"doc_id": i, "lang": "en", "source": "web"} | row
            for i, row in enumerate(rows)
        ]
        return spark.createDataFrame(rows, DOCS_SCHEMA).repartition(partitions)

    return build


@pytest.fixture(autouse=True)
def plain_broadcasts(spark, monkeypatch):
    """Assert that broadcast values do not reference this package, since executors may not have it."""
    original_broadcast = spark.sparkContext.broadcast

    def checked_broadcast(value):
        assert b"landloom" not in pickle.dumps(value)
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", checked_broadcast)
