"""Versioned storage for publishing multiple tables atomically."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hoopmart.errors import NothingPublishedError
from hoopmart.model import StarSchema, Table
from hoopmart.sources.files import HadoopFileSystem
from hoopmart.sources.tables import TableFolder, empty_table, table_like

log = logging.getLogger(__name__)

_AMENDMENT_SUFFIX = "-amendment"


class Store:
    """Stores numbered versions of a set of tables. Readers only see complete versions.

    Each version is written to a new folder and published by creating an empty marker file of the same name
    under ``_published``, which is atomic on every file system and object store. Nothing is ever
    overwritten, so a failed or killed job leaves the previous version intact, and readers stay on the
    version they opened. Concurrent writers are not supported.

    If no root is given, a new store is created in the shared scratch space.
    """

    def __init__(self, spark: SparkSession, root: str | None) -> None:
        self.spark = spark
        self.root = TableFolder(spark, root).path
        self._files = HadoopFileSystem(spark, self.root)

    def versions(self) -> dict[int, TableFolder]:
        """Return the published versions keyed by version number, oldest first."""
        versions, search_paths = {}, []
        for name in self._files.names(f"{self.root}/_published"):
            fallbacks = search_paths if name.endswith(_AMENDMENT_SUFFIX) else []
            search_paths = [f"{self.root}/{name}", *fallbacks]
            versions[int(name.split("-")[0])] = TableFolder(
                self.spark, search_paths[0], fallbacks
            )
        return versions

    def current(self) -> TableFolder:
        """Return the latest version. Read all tables from the returned folder to get a consistent snapshot."""
        versions = self.versions()
        if not versions:
            raise NothingPublishedError(f"nothing has been published to {self.root}")
        return versions[max(versions)]

    @contextmanager
    def draft(
        self, version: int | None = None, amend: bool = False
    ) -> Iterator[TableFolder]:
        """Yield a folder for the next version, publishing it on success and discarding it if the block raises.

        With ``amend``, tables missing from this version are read from the previous one.
        """
        if version is None:
            version = max(self.versions(), default=0) + 1
        name = f"{version:010d}-{uuid4().hex}{_AMENDMENT_SUFFIX if amend else ''}"
        folder = TableFolder(self.spark, f"{self.root}/{name}")
        try:
            yield folder
        except Exception:
            self._files.discard(folder.path)
            raise
        self._files.touch(f"{self.root}/_published/{name}")
        log.info("Published %s", folder.path)

    def publish(self, dfs_by_name: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish a version with one table per named DataFrame, and read the tables back."""
        tables = [table_like(name, df) for name, df in dfs_by_name.items()]
        with self.draft() as folder:
            folder.write_all(zip(tables, dfs_by_name.values(), strict=True))
        return {table.name: folder.read(table) for table in tables}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a version that holds a single table, and read it back."""
        return self.publish({name: df})[name]

    def read_across(self, table: Table) -> DataFrame:
        """Read an append-only table across all versions, each of which contributes its own rows."""
        locations = [folder.location(table) for folder in self.versions().values()]
        return (
            self.spark.read.schema(table.schema).parquet(*locations)
            if locations
            else empty_table(self.spark, table)
        )


def open_tables(spark: SparkSession, path: str) -> TableFolder:
    """Open the current version if ``path`` is a versioned store, otherwise the folder itself."""
    versions = Store(spark, path).versions()
    return versions[max(versions)] if versions else TableFolder(spark, path)


def open_star(spark: SparkSession, path: str) -> StarSchema:
    """Read the three star schema tables at ``path``, all from the same version."""
    return open_tables(spark, path).read_star()


def read_tables(spark: SparkSession, path: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables at ``path``, all from the same version."""
    return list(map(open_tables(spark, path).read, tables))
