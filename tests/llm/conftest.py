"""Shared fixtures for the corpus tests."""

import io
import os
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer

from ordercast.session import settings


class WorkerImportChecker(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "ordercast"
        ), f"a task would have to import {module}.{name}"
        # Broadcast variables can only be resolved on a real worker, so substitute the broadcast ID.
        return (
            int
            if module == "pyspark.core.broadcast"
            else super().find_class(module, name)
        )


@pytest.fixture(autouse=True)
def workers_without_the_library(monkeypatch):
    """Fail if deserializing a task would require a worker to import ``ordercast``."""
    original_dumps = CloudPickleSerializer.dumps

    def serialize_and_check_imports(serializer, task):
        pickled = original_dumps(serializer, task)
        WorkerImportChecker(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", serialize_and_check_imports)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def tiny_slices(monkeypatch):
    """Reduce the slice size so that even a small corpus spans many slices and buckets."""
    monkeypatch.setattr("ordercast.llm.arrays.TEXT_BYTES_AT_ONCE", 3_000)


@pytest.fixture
def bundled(monkeypatch, tiny_slices):
    """Force even a small corpus to shuffle buckets in bundles and share home buckets across slices."""
    monkeypatch.setattr("ordercast.llm.buckets.MAX_PACKS", 1)
    monkeypatch.setattr("ordercast.llm.repeat_walks.HOMES_PER_TASK", 1)


@pytest.fixture
def no_broadcast(monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr("ordercast.llm.joins.BROADCAST_BYTES", -1)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles still run as multiple tasks."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
