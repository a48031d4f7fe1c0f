"""Simulate a worker failure by dropping shuffle output in the middle of a stage."""

from __future__ import annotations

import inspect
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from pathlib import Path
from threading import Event
from types import ModuleType
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

_TIMEOUT_SECONDS = 60


@contextmanager
def losing_shuffles(
    spark: SparkSession, folder: Path, module: ModuleType, name: str
) -> Iterator[None]:
    """Drop all shuffle output once the first tasks call the function ``name``.

    Those tasks finish with the input they already fetched. Later tasks read output recomputed by
    the upstream stages. The context manager fails unless a stage calling the function was retried.
    """
    original = getattr(module, name)
    stage_markers_dir = folder / "reached"
    loss_marker = folder / "lost"
    stop_event = Event()

    @wraps(original, assigned=["__annotations__"])
    def blocking_wrapper(*args):
        (stage_markers_dir / str(TaskContext.get().stageId())).mkdir(
            parents=True, exist_ok=True
        )
        deadline = time.monotonic() + _TIMEOUT_SECONDS
        while not loss_marker.exists() and time.monotonic() < deadline:
            time.sleep(0.01)
        return original(*args)

    def simulate_worker_loss() -> None:
        jvm_context = spark._jsc.sc()
        map_output_tracker = jvm_context.env().mapOutputTracker()
        while not stage_markers_dir.exists():
            if stop_event.wait(0.01):
                return
        epoch = map_output_tracker.getEpoch()
        host = jvm_context.env().blockManager().blockManagerId().host()
        jvm_context.dagScheduler().workerRemoved("worker", host, "lost for a test")
        while map_output_tracker.getEpoch() == epoch and not stop_event.wait(0.01):
            pass
        loss_marker.touch()

    blocking_wrapper.__signature__ = inspect.signature(original)
    with patch.object(module, name, blocking_wrapper), ThreadPoolExecutor() as pool:
        future = pool.submit(simulate_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    status_tracker = spark.sparkContext.statusTracker()
    stages = [
        status_tracker.getStageInfo(int(marker.name))
        for marker in stage_markers_dir.iterdir()
    ]
    assert any(stage.currentAttemptId for stage in stages), "no stage had to run again"


def with_nondeterministic_order(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` and vary the row order per task attempt, as on a real cluster."""

    def permute_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().taskAttemptId())
        return (batch.take(rng.permutation(len(batch))) for batch in batches)

    return df.repartition(2, key).mapInArrow(permute_rows, df.schema)
