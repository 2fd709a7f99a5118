"""Write a stream to a versioned store with exactly-once semantics.

Micro-batch *n* writes all its tables as version *n* of the store. If Spark replays an already published
batch after a restart, the write is skipped, so no rows are lost or duplicated and a job's tables are
always consistent with each other.

Late-arriving rows must not be dropped, so there is no watermark. Time-keyed state is kept in those
tables, and per-player state in Spark's state store; see ``hoopmart.streaming.newest``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.errors import MissingTableError
from hoopmart.model import Table
from hoopmart.operators.frames import get_latest_per_key, union_by_name
from hoopmart.runtime import staging
from hoopmart.sources.files import HadoopFileSystem
from hoopmart.sources.store import Store
from hoopmart.sources.tables import TableFolder, as_declared, empty_table

FILES_PER_BATCH = 1000

# Number of batches between full snapshots of a keyed table. The batches in between write only deltas.
BATCHES_PER_SNAPSHOT = 16


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, regardless of file age."""
    folder = TableFolder(spark, data_dir)
    if not folder.has(table):
        raise MissingTableError(
            f"there is no {folder.location(table)}; a stream reads a folder of tables, not a store"
        )
    reader = spark.readStream.schema(table.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # A glob pattern allows the table to be either a single file or a directory.
    return reader.parquet(
        f"{folder.path}/{{{table.name}.parquet,{table.name}.increments/*}}"
    )


def read_upserted(
    store: Store, table: Table, only: DataFrame | None = None
) -> DataFrame:
    """Read the current rows of an upserted table, optionally restricted to the keys in ``only``."""
    return _apply_deltas(_read_snapshot_and_deltas(store, table), table, only)


def read_overwritten(store: Store, table: Table) -> DataFrame:
    """Read the current rows of a table that every batch rewrites in full."""
    return (
        store.current().read(table)
        if store.versions()
        else empty_table(store.spark, table)
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, the store holding the previous versions, and the output folder for its own version.

    Every action on ``rows`` recomputes them. ``stage`` materializes a DataFrame for reuse until the batch ends.
    """

    number: int
    rows: DataFrame
    store: Store
    folder: TableFolder
    stage: Callable[[DataFrame], DataFrame]

    def upsert(
        self, table: Table, changes_df: DataFrame, obsolete: str = "false"
    ) -> None:
        """Upsert one row per key, keeping the existing row if it is newer by the table's ``newest_by`` columns.

        Rows matching ``obsolete`` are tombstones: they replace the existing row and are dropped at the next snapshot.
        """
        if self.number % BATCHES_PER_SNAPSHOT == 0 and self.number > 0:
            changes_df = _apply_deltas(
                [
                    *_read_snapshot_and_deltas(self.store, table),
                    as_declared(changes_df, table),
                ],
                table,
            )
            changes_df = changes_df.filter(f"NOT ({obsolete})")
        self.folder.write(table, changes_df)


def process_available_batches(
    stream_df: DataFrame, store: Store, write_batch: Callable[[MicroBatch], None]
) -> None:
    """Process all available input, calling ``write_batch`` once per micro-batch, and then stop."""
    checkpoint = f"{store.root}/_checkpoint"
    if store.versions() and not HadoopFileSystem(store.spark, checkpoint).exists(
        checkpoint
    ):
        raise ValueError(
            f"{store.root} has versions but no stream checkpoint, so new batches would pass for old ones"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in store.versions():
            with staging(store.spark) as stage, store.draft(batch_id) as folder:
                write_batch(MicroBatch(batch_id, batch_df, store, folder, stage))
        else:
            # A replayed batch must still be computed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()

    # In update mode, aggregations emit only the keys present in the batch. Other streams emit all their rows.
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint)
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_snapshot_and_deltas(store: Store, table: Table) -> list[DataFrame]:
    """Read a keyed table's latest snapshot and subsequent deltas, oldest first."""
    versions = store.versions()
    snapshot_version = (
        max(versions, default=0) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT
    )
    layer_dfs = [
        folder.read(table)
        for version, folder in versions.items()
        if version >= snapshot_version
    ]
    return layer_dfs or [empty_table(store.spark, table)]


def _apply_deltas(
    layer_dfs: Sequence[DataFrame], table: Table, only: DataFrame | None = None
) -> DataFrame:
    merged_df = union_by_name(
        df.selectExpr("*", f"{layer} AS _layer") for layer, df in enumerate(layer_dfs)
    )
    if only is not None:
        join_keys = [column for column in table.key if column in only.columns]
        merged_df = merged_df.filter(_build_pruning_filter(table, only)).join(
            only, join_keys, "left_semi"
        )
    if len(layer_dfs) > 1:
        merged_df = get_latest_per_key(
            merged_df, table.key, [*table.newest_by, "_layer"]
        )
    return merged_df.selectExpr(*table.columns)


def _build_pruning_filter(table: Table, only: DataFrame) -> Column:
    """Build a pushdown filter on the first key column to prune partitions or row groups from other time ranges."""
    column = table.key[0]
    if column in table.partition_by:
        return F.col(column).isin(
            [value for (value,) in only.select(column).distinct().collect()]
        )
    return F.col(column).between(
        *(only.selectExpr(f"{bound}({column})").scalar() for bound in ("min", "max"))
    )
