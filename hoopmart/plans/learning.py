"""Machine learning jobs on stored career data. Jobs that fit a model publish it to ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.model import FACTS, PLAYERS
from hoopmart.operators import profiles, regression
from hoopmart.operators.neighbours import find_nearest_neighbours
from hoopmart.runtime import materialize
from hoopmart.sources.store import Store, open_tables, read_tables


def similar_players(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find the nearest neighbours by per-36-minute stats for each player who meets the minutes threshold."""
    neighbours_df = find_nearest_neighbours(
        _read_profiles(spark, data_dir), "player_id", profiles.PROFILE_STATS, count
    )
    return neighbours_df.withColumnRenamed("neighbour", "similar_player_id")


def player_archetypes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster players by playing style and return the assignments. Load the saved model with ``Styles.from_table``."""
    model, assignments_df = profiles.fit_style_clusters(
        _read_profiles(spark, data_dir), count
    )
    Store(spark, output_dir).replace(profiles.STYLES.name, model.as_table(spark))
    return assignments_df


def stat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find careers whose rates are multivariate outliers, which may indicate data errors."""
    return profiles.find_outlier_profiles(_read_profiles(spark, data_dir))


def impute_minutes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing or implausible minutes, and predict minutes for held-out rows to evaluate the model."""
    examples_df = regression.build_minutes_examples(
        open_tables(spark, data_dir).read(FACTS)
    )
    model = regression.fit_minutes_model(examples_df)
    Store(spark, output_dir).replace(regression.WEIGHTS.name, model.as_table(spark))
    return regression.predict_minutes(examples_df, model)


def predict_roster_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of being active for held-out players and players with no roster status."""
    examples_df = materialize(
        regression.build_status_examples(*read_tables(spark, data_dir, PLAYERS, FACTS))
    )
    model = regression.fit_status_model(examples_df)
    Store(spark, output_dir).replace(regression.WEIGHTS.name, model.as_table(spark))
    return regression.predict_status(examples_df, model)


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.build_production_profiles(open_tables(spark, data_dir).read(FACTS))
