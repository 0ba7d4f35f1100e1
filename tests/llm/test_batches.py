"""Tests for Python worker cleanup after a task."""

import pyarrow as pa
import pytest

from tidebook.llm.batches import release_memory_after


def test_task_uses_system_allocator_and_restores_default_on_failure():
    def task():
        yield pa.array([pa.default_memory_pool().backend_name])
        raise ValueError("failed for the test")

    default_backend = pa.default_memory_pool().backend_name
    results = release_memory_after(task())
    first_batch = next(results)
    with pytest.raises(ValueError, match="failed for the test"):
        next(results)
    assert first_batch.to_pylist() == ["system"]
    assert pa.default_memory_pool().backend_name == default_backend
