"""Scratch folders and intermediate results on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.filesystem import FileSystem

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = f"file:{tempfile.mkdtemp(prefix='starmart-')}"
    FileSystem(spark, temp_dir).remove_at_exit(temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to Parquet in the shared folder and read it back, using `spark` if given.

    The copy truncates lineage, survives executor loss and gives the optimizer accurate size
    statistics. It is deleted when the enclosing `scratch_scope` ends, or else on application exit.
    """
    spark = spark or df.sparkSession
    scope = _scope_folder.get()
    folder = (
        f"{scope}/{uuid.uuid4().hex}" if scope else new_folder(spark, "intermediate")
    )
    df.write.parquet(folder)
    if not scope:
        FileSystem(spark, folder).remove_at_exit(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results materialized within this context when it exits."""
    folder = new_folder(spark, "intermediates")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        FileSystem(spark, folder).remove(folder)
