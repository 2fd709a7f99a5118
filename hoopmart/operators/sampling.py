"""Deterministic sampling that is independent of row order and partitioning."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.model import StarSchema
from hoopmart.operators.frames import aggregate, null_safe_lookup_join, union_by_name
from hoopmart.runtime import materialize_as_table

BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, stratum: str, key: str, share: float, seed: int
) -> DataFrame:
    """Sample exactly ``share`` of each stratum, rounded up, taking the rows with the lowest hash of their unique key.

    Hashes are uniform, so their leading bits split each stratum into evenly sized buckets. Per-bucket counts
    identify the buckets that contribute to the sample, and only their rows are ranked, within each bucket.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    # Use an exact fraction: the double 0.1 is slightly over a tenth, so that share of 30 rows could round up to 4.
    fraction = Fraction(share).limit_denominator(1_000_000)

    def within_share_sql(preceding_count: str) -> str:
        return f"({preceding_count}) * {fraction.denominator} < _stratum_size * {fraction.numerator}"

    key_hash = f"xxhash64({int(seed)}L, {key})"
    bucket_key = [stratum, "_band"]
    bucketed = df.selectExpr(
        "*", f"shiftright({key_hash}, {64 - BUCKET_BITS}) AS _band"
    )
    bucket_offsets = aggregate(bucketed, bucket_key, "count(*) AS size").selectExpr(
        *bucket_key,
        f"sum(size) OVER (PARTITION BY {stratum} ORDER BY _band) - size AS _in_lower_bands",
        f"sum(size) OVER (PARTITION BY {stratum}) AS _stratum_size",
    )
    ranked = null_safe_lookup_join(
        bucketed,
        materialize_as_table(bucket_offsets.where(within_share_sql("_in_lower_bands"))),
        bucket_key,
        "inner",
    ).selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {stratum}, _band ORDER BY {key_hash}, {key}) - 1 AS _in_own_band",
    )
    return ranked.where(within_share_sql("_in_lower_bands + _in_own_band")).selectExpr(
        *df.columns
    )


def subset_star_by_players(star: StarSchema, players: DataFrame) -> StarSchema:
    """Filter the star schema to the given players, all their facts and the teams referenced by either."""
    facts = star.facts.join(players, "player_id", "left_semi")
    team_ids = union_by_name(
        [players.selectExpr("current_team_id AS team_id"), facts.selectExpr("team_id")]
    ).distinct()
    return StarSchema(players, star.teams.join(team_ids, "team_id", "left_semi"), facts)


def bounded_sample(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest absolute hash of their unique key, in that order."""
    normalized_hash = F.abs(F.xxhash64(key) / 2.0**63)
    # Pre-filter to about twice the sample size so that only a few rows from each task need to be merged.
    return (
        df.where(normalized_hash * df.count() <= 2 * sample_size + 100)
        .orderBy(normalized_hash)
        .limit(sample_size)
    )


def pilot_sample(
    df: DataFrame, key: str, columns: Sequence[str], sample_size: int, row_count: int
) -> np.ndarray:
    """Sample about ``sample_size`` of ``row_count`` rows by unique key into a local matrix to initialize a search."""
    sampled = df.where(
        f"abs(xxhash64({key}) / {2**63}D) <= {sample_size / max(row_count, 1)!r}D"
    )
    return (
        sampled.selectExpr(key, *columns)
        .toArrow()
        .sort_by(key)
        .drop_columns(key)
        .to_pandas()
        .to_numpy(dtype=float)
    )
