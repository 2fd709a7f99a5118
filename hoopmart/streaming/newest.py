"""Track the latest row per key in Spark's state store, so a batch's cost depends only on the keys it contains."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from hoopmart.functions.scalars import struct_of
from hoopmart.runtime import register_module_by_value, get_task_slots

register_module_by_value(__name__)

# The time ordering columns, expressed as 64-bit integers.
TIME_ORDER_EXPRS = ("unix_micros(fetched_at)", "payload_seq", "row_no")

# Approximate number of hash buckets per task. Keys are passed to Python one bucket at a time.
BUCKETS_PER_TASK = 32

# Identifies a micro-batch; earlier batches sort higher. Spark checkpoints the timestamp, so it is stable on replay.
_CURRENT_BATCH_MARKER = "-unix_micros(current_timestamp())"


def get_latest_candidates(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    value_exprs: Sequence[str],
) -> DataFrame:
    """Return the keys, values and ``_order`` of rows that may be the latest for their key.

    Rows are ordered by the integer expressions in ``order_by``. Each task keeps one row per key in each Arrow
    batch, which reduces hot keys before any shuffle. A streaming aggregation would do the same, but cannot be
    followed by another stateful operator.
    """
    # Arrow sorts nulls last and Spark sorts them first. Coalesce to the minimum bigint so both treat them as oldest.
    order_exprs = [
        f"coalesce(bigint({expr}), {-(1 << 63)}L) AS _order_{index}"
        for index, expr in enumerate(order_by)
    ]

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _get_last_rows_per_key(
                pa.table(batch), key_columns, ["_order"]
            ).to_batches()

    projected_df = df.selectExpr(
        *key_columns, *value_exprs, f"{struct_of(order_exprs)} AS _order"
    )
    return projected_df.mapInArrow(
        deduplicate_batches, projected_df.schema.toNullable()
    )


def build_latest_changelog(
    candidates_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Build a changelog for incremental sums: ``sign`` is 1 for a new latest row and -1 for the row it replaces.

    Each batch contributes one candidate per key, and a streaming aggregation keeps the latest two per key.
    If the first comes from the current batch, it supersedes the second. Ties go to the earlier batch.
    ``max_by`` would discard the superseded row, and recovering it would require a full state scan.
    """
    value_columns = candidates_df.drop(*key_columns, "_order").columns
    bucket = F.pmod(
        F.xxhash64(*key_columns),
        F.lit(BUCKETS_PER_TASK * get_task_slots(candidates_df.sparkSession)),
    )
    deduplicated_df = candidates_df.groupBy(bucket).applyInArrow(
        lambda table: _get_last_rows_per_key(
            table, key_columns, ["_order", *value_columns]
        ),
        candidates_df.schema,
    )

    candidate_struct = struct_of(
        ["_order.*", f"{_CURRENT_BATCH_MARKER} AS _batch", *value_columns]
    )
    tagged_df = deduplicated_df.selectExpr(*key_columns, f"{candidate_struct} AS offer")
    top_two_df = tagged_df.groupBy(*key_columns).agg(
        InternalFunction.collect_top_k(F.col("offer"), 2, reverse=False).alias("newest")
    )
    changes_df = top_two_df.filter(
        f"newest[0]._batch = {_CURRENT_BATCH_MARKER}"
    ).selectExpr(*key_columns, "posexplode(newest) AS (place, offer)")
    return changes_df.selectExpr(
        *key_columns,
        *(f"offer.{name}" for name in value_columns),
        "IF(place = 0, 1L, -1L) AS sign",
    )


def _get_last_rows_per_key(
    table: pa.Table, key_columns: Sequence[str], order_by: Sequence[str]
) -> pa.Table:
    sorted_table = table.sort_by([(column, "ascending") for column in order_by])
    indexed_table = sorted_table.append_column(
        "row", pa.array(np.arange(table.num_rows))
    )
    return sorted_table.take(
        indexed_table.group_by(list(key_columns)).aggregate([("row", "max")])["row_max"]
    )
