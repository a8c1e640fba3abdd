"""Utilities for multi-step jobs: scratch directories, lineage truncation, scoped caching and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seismart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# This Parquet codec halves the size of hex keys, which Spark's default codec does not compress.
COMPACT_CODEC = "zstd"
# In memory, keys and triples are roughly 50x the size of their compressed source rows.
BYTES_PER_TASK = 4 << 20

_SIZED_FILES, _TEXT_PER_PACKED_BYTE = 200, 6

_scratch_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seismart-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory, deleted when its ``scratch_scope`` or the application exits."""
    scratch_dir, cleanup = files.create_temp_dir(spark, get_shared_dir(spark))
    if exit_stack := _scratch_exit_stack.get():
        exit_stack.callback(cleanup)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. DataFrames backed by them must not outlive it."""
    with ExitStack() as exit_stack:
        exit_stack.callback(
            _scratch_exit_stack.reset, _scratch_exit_stack.set(exit_stack)
        )
        yield


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup in the block, so Spark deletes each action's shuffle files when it finishes."""
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(
            spark, spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        _cleanup_ref_counts[spark] += 1
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(
                    SHUFFLE_CLEANUP_SETTING, _previous_cleanup_settings.pop(spark)
                )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total compressed size in bytes of the DataFrame's input files from a sample of them."""
    spark = rows.sparkSession
    uris = sorted(rows.inputFiles())
    sample_sizes = [
        files.get_file_size(spark, uri)
        // (1 if uri.endswith((".parquet", ".gz")) else _TEXT_PER_PACKED_BYTE)
        for uri in uris[:: len(uris) // _SIZED_FILES + 1]
    ]
    return sum(sample_sizes) * len(uris) // max(len(sample_sizes), 1)


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input to keep partition size stable.

    Useful before a high-cardinality aggregation, where partial aggregation would otherwise build a
    hash table of each entire input split.
    """
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        estimate_input_bytes(rows) // bytes_per_task,
    )
    return rows.repartition(num_partitions, *keys)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a shared scratch directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so later joins only broadcast the result if it is actually small.
    """
    spark = rows.sparkSession
    path = files.join(create_scratch_dir(spark), "rows")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_aggregate(
    rows: DataFrame, agg_expr: Column, compression: str | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute one aggregate over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, agg_expr.alias("value")), compression
    )
    return materialized_df, observation.get["value"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. An already cached DataFrame is left unchanged."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from Python values via Arrow, so it needs no Python worker and has a known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
