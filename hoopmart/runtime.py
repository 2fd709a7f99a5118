"""Utilities for Spark sessions, shared scratch storage and concurrent actions."""

import math
import sys
import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse
from uuid import uuid4

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hoopmart.sources.files import HadoopFileSystem

ROW_GROUP_BYTES = 128 << 20

# Performance tuning only; these settings do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Intermediate tables are written once and read soon after, often with higher parallelism than the write.
_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}


def session_builder(app_name: str = "hoopmart") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller configures the master and cluster size."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="hoopmart-")
    if urlparse(root).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/hoopmart-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint that survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that Spark has accurate size statistics for broadcast decisions."""
    return _write_and_read(df, new_scratch_path(df.sparkSession))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_as_table`` whose tables are deleted when the context exits.

    For wide DataFrames that are read repeatedly, column pruning makes Parquet faster than a checkpoint.
    """
    staging_dir = new_scratch_path(spark)
    try:
        yield lambda df: _write_and_read(df, f"{staging_dir}/{uuid4().hex}")
    finally:
        HadoopFileSystem(spark, staging_dir).discard(staging_dir)


def iterate(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done``, materializing each iteration as a table in the shared scratch directory.

    Tables have accurate size statistics, whereas a checkpoint inherits an estimate that each self-join would square.
    """
    spark = initial_df.sparkSession
    state_df = _write_and_read(initial_df, path := new_scratch_path(spark))
    while not is_done(state_df):
        previous_path = path
        path = new_scratch_path(spark)
        state_df = _write_and_read(step(state_df), path)
        HadoopFileSystem(spark, previous_path).discard(previous_path)
    return state_df


def split_into_batches(
    df: DataFrame, keys: Sequence[str], batch_size: int
) -> Iterator[DataFrame]:
    """Hash-partition by ``keys`` into batches of about ``batch_size`` rows that can be committed separately."""
    spark, df = df.sparkSession, materialize(df)
    num_batches = math.ceil(df.count() / batch_size)
    if num_batches <= 1:
        yield from [df] * num_batches
        return
    # Write one partition directory per batch so that each read can prune the other batches.
    path = new_scratch_path(spark)
    batched_df = df.selectExpr(
        "*", f"pmod(xxhash64({', '.join(keys)}), {num_batches}) AS wave"
    )
    try:
        batched_df.repartition("wave").write.parquet(path, partitionBy="wave")
        partitioned_df = spark.read.schema(batched_df.schema).parquet(path)
        for batch_id in range(num_batches):
            yield partitioned_df.filter(f"wave = {batch_id}").drop("wave")
    finally:
        HadoopFileSystem(spark, path).discard(path)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before returning or raising."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_task_slots(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the logical plan's size estimate, which Spark derives from the input file sizes."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged.

    Spark sizes tasks by bytes and cannot split a row group, so one or two tasks would otherwise do all the work.
    Parsing a ``payload`` costs ten times as much as shuffling it, so those inputs use a higher size threshold.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < ROW_GROUP_BYTES * (
        8 if "payload" in df.columns else 1
    )
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) < num_cores
        else df
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**_SCRATCH_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
