"""Low-cost approximate metrics for monitoring the extracts and the stored facts."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.model import CAREER_ROWS, FACT_KEY, FACTS
from hoopmart.operators import sketches
from hoopmart.plans.extracts import read_careers
from hoopmart.sources.store import open_tables


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct players and fact keys fetched each week, and the cumulative distinct key count."""
    return sketches.estimate_weekly_distinct_counts(read_careers(spark, data_dir))


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the main career stats in each league."""
    return sketches.estimate_stat_percentiles(open_tables(spark, data_dir).read(FACTS))


def approx_hot_request_keys(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the request keys that account for at least ``share`` of all fetched rows, with estimated counts."""
    return sketches.find_heavy_hitters(
        open_tables(spark, data_dir).read(CAREER_ROWS), "request_key", share
    )


def approx_missing_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the fetched fact keys that are not stored yet.

    The result is exact, because anti-joining distinct keys shuffles less data than a Bloom filter would.
    """
    stored_keys = (
        open_tables(spark, store_dir or data_dir)
        .read(FACTS)
        .select(*FACT_KEY)
        .distinct()
    )
    return (
        read_careers(spark, data_dir)
        .select(*FACT_KEY)
        .distinct()
        .join(stored_keys, list(FACT_KEY), "left_anti")
    )
