"""Read landed response files: ``<root>/season=<season>/league_id=<league>/[<shard>/]<payload_seq>.json``.

Spark reads the file contents. Its file sources skip empty files, so those are found by a distributed directory
listing, with one task per run and then per shard. The listing uses PyArrow, which needs its own credentials
for object stores and requires libhdfs for HDFS.
"""

import os
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from hoopmart.model import Table
from hoopmart.operators.frames import union_by_name
from hoopmart.runtime import (
    materialize_as_table,
    register_module_by_value,
    get_task_slots,
)
from hoopmart.sources.tables import literal_table

register_module_by_value(__name__)

_ENTRIES = Table("entries", {"path": "string", "is_folder": "boolean"})


def open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a path or URI, and the path within it. Both can be serialized to executors."""
    return fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", path) if ":/" in path else os.path.abspath(path)
    )


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file with ``payload_seq``, ``season``, ``league_id``, ``byte_count`` and ``payload``.

    Malformed content never fails the read. Invalid UTF-8 gives a null payload, and a non-numeric file name
    gives a null ``payload_seq``. The season and league in a path may be percent-encoded.
    """
    non_empty_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(root))
        .filter("length > 0")
    )
    empty_files_df = _find_empty_files(spark, str(root)).selectExpr(
        "path", "0L AS length", "X'' AS content"
    )
    return union_by_name([non_empty_df, empty_files_df]).selectExpr(
        r"try_cast(regexp_extract(path, r'/(-?[0-9]+)\.json\z') AS BIGINT) AS payload_seq",
        _partition_value_sql("season"),
        _partition_value_sql("league_id"),
        "length AS byte_count",
        "try_validate_utf8(string(content)) AS payload",
    )


def _find_empty_files(spark: SparkSession, root: str) -> DataFrame:
    file_system, root_path = open_file_system(root)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders = (folder for batch in batches for folder in batch["path"].to_pylist())
        entries = (
            entry
            for folder in folders
            for entry in _list_folders_and_empty_files(file_system, folder)
        )
        for chunk in batched(entries, 10_000):
            yield pa.record_batch(list(zip(*chunk, strict=True)), ["path", "is_folder"])

    level_dfs = [literal_table(spark, _ENTRIES, [(root_path, True)])]
    while not (folders_df := level_dfs[-1].filter("is_folder")).isEmpty():
        level_dfs.append(
            materialize_as_table(
                folders_df.repartition(get_task_slots(spark)).mapInArrow(
                    list_entries, _ENTRIES.schema
                )
            )
        )
    return union_by_name(level_dfs).filter("NOT is_folder")


def _list_folders_and_empty_files(
    file_system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_folder)`` for each subfolder and empty file, skipping hidden entries.

    Local folders are scanned lazily. Other file systems load the whole listing at once, so shard large runs.
    """
    if isinstance(file_system, fs.LocalFileSystem):
        entries = (
            file_system.get_file_info(entry.path) for entry in os.scandir(folder)
        )
    else:
        entries = file_system.get_file_info(fs.FileSelector(folder))
    for entry in entries:
        if not entry.base_name.startswith(("_", ".")) and not entry.size:
            yield entry.path, entry.type == fs.FileType.Directory


def _partition_value_sql(column: str) -> str:
    """Build SQL that extracts and URL-decodes the last ``<column>=`` value in a path, preserving plus signs."""
    return f"try_url_decode(replace(regexp_extract(path, '.*/{column}=([^/]*)/'), '+', '%2B')) AS {column}"
