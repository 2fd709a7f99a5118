"""Folders of Parquet tables, read and written with declared schemas."""

from collections.abc import Iterable, Sequence
from functools import cached_property, partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopmart.model import STAR, StarSchema, Table
from hoopmart.runtime import run_concurrently, new_scratch_path, repartition_if_small
from hoopmart.sources.files import HadoopFileSystem


class TableFolder:
    """A folder in which each table is a Parquet file or directory named ``<table>.parquet``.

    Appended rows are stored alongside the table in ``<table>.increments``. Tables missing from the folder
    are looked up in ``fallbacks``, in order. If no path is given, a new folder in the shared scratch
    space is used.
    """

    def __init__(
        self, spark: SparkSession, path: str | None, fallbacks: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.fallbacks = tuple(fallbacks)
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark)

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)

    def location(self, table: Table) -> str:
        primary, *fallbacks = (
            f"{path}/{table.name}.parquet" for path in (self.path, *self.fallbacks)
        )
        return (
            next(filter(self._files.exists, [primary, *fallbacks]), primary)
            if fallbacks
            else primary
        )

    def has(self, table: Table) -> bool:
        return self._files.exists(self.location(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. Columns missing from the files are null."""
        increments_dir = self._increments(table)
        increment_paths = [
            f"{increments_dir}/{name}" for name in self._files.names(increments_dir)
        ]
        return self.spark.read.schema(table.schema).parquet(
            self.location(table), *increment_paths
        )

    def read_if_present(self, table: Table) -> DataFrame:
        return self.read(table) if self.has(table) else empty_table(self.spark, table)

    def read_for_parsing(self, table: Table) -> DataFrame:
        """Read a table for expensive per-row processing, repartitioning it across all cores if it is small."""
        return repartition_if_small(self.read(table))

    def read_star(self) -> StarSchema:
        return StarSchema(*map(self.read, STAR))

    def write(self, table: Table, df: DataFrame) -> None:
        """Create a table with the declared columns, order and types. An empty table keeps its schema."""
        df = as_declared(df, table)
        if table.partition_by:
            # Rebalance so that small partitions become a single file and large ones are split across tasks.
            df = df.hint("rebalance", *table.partition_by)
        df.write.parquet(
            self.location(table), partitionBy=list(table.partition_by) or None
        )

    def write_all(self, tables: Iterable[tuple[Table, DataFrame]]) -> None:
        run_concurrently(
            self.spark, *(partial(self.write, table, df) for table, df in tables)
        )

    def write_star(self, star: StarSchema) -> None:
        self.write_all(zip(STAR, star, strict=True))

    def append(self, table: Table, df: DataFrame) -> None:
        """Atomically append rows to a table, which may be a single file.

        The files are written to a staging folder, which is then moved into place. Spark's append mode
        would also commit files left behind by a killed job, duplicating those rows.
        """
        increment_id = uuid4().hex
        staging_dir = f"{self.path}/_incoming-{increment_id}"
        try:
            as_declared(df, table).write.parquet(staging_dir)
        except Exception:
            self._files.discard(staging_dir)
            raise
        self._files.move(
            staging_dir,
            (
                f"{self._increments(table)}/{increment_id}"
                if self.has(table)
                else self.location(table)
            ),
        )

    def _increments(self, table: Table) -> str:
        return self.location(table).removesuffix(".parquet") + ".increments"


def table_like(name: str, df: DataFrame) -> Table:
    """Create a table definition from the schema of ``df``."""
    return Table(name, dict(df.dtypes))


def as_declared(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns from ``df`` in declared order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in table.columns.items()
        )
    )


def literal_table(
    spark: SparkSession, table: Table, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow embeds them in the plan and avoids a Python task."""
    schema = StructType.fromDDL(table.schema)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_columns = ", ".join(
        f"CAST(NULL AS {sql_type}) AS `{name}`"
        for name, sql_type in table.columns.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def empty_star(spark: SparkSession) -> StarSchema:
    return StarSchema(*(empty_table(spark, table) for table in STAR))
