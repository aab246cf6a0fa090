"""Fixtures for the corpus operator tests."""

import os
import pickle
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrameWriter


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    """Return the path to 1,000 documents with duplicates, low-quality text and secrets, plus labels and embeddings."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(autouse=True)
def plain_broadcasts(monkeypatch):
    """Reject broadcasts of meterspark classes: they are pickled by reference, so executors would need the package."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        assert isinstance(value, bytes) or b"meterspark" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)


@pytest.fixture
def without_python(monkeypatch):
    """Fail if any table the test writes, including intermediate tables, requires a Python worker."""
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    yield
    assert plans and not any(
        operator in plan
        for plan in plans
        for operator in ("EvalPython", "InPandas", "InArrow")
    )
