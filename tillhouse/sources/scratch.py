"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.folders import Folder

# Stored in the session config so that it propagates to streaming query sessions.
_SCRATCH_FOLDER_CONF_KEY = "tillhouse.scratch.folder"
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared `spark.checkpoint.dir` directory."""
    return f"{_get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it gives the
    optimiser accurate size statistics and allows column pruning.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def disposable_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope new scratch paths to a temporary directory that is deleted on exit.

    DataFrames built inside the context must not be used after it exits.
    """
    with Folder(spark, _get_checkpoint_dir(spark)).temporary("tillhouse") as name:
        previous_name = spark.conf.get(_SCRATCH_FOLDER_CONF_KEY, "")
        spark.conf.set(_SCRATCH_FOLDER_CONF_KEY, name)
        try:
            yield
        finally:
            spark.conf.set(_SCRATCH_FOLDER_CONF_KEY, previous_name)


@contextmanager
def step_scratch(spark: SparkSession) -> Iterator[None]:
    """Like `disposable_scratch`, but thread-local so that other jobs can run concurrently."""
    parent_folder = Folder(spark, _get_scratch_folder(spark))
    with parent_folder.temporary("step") as name:
        token = _step_folder.set(f"{parent_folder.path}/{name}")
        try:
            yield
        finally:
            _step_folder.reset(token)


def _get_scratch_folder(spark: SparkSession) -> str:
    parts = (_get_checkpoint_dir(spark), spark.conf.get(_SCRATCH_FOLDER_CONF_KEY, None))
    return _step_folder.get() or "/".join(filter(None, parts))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode.

    Clusters must configure it, because a temporary directory exists on only one machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")
