"""Linear models for imputing minutes and roster status, fitted with MLlib and scored with SQL expressions."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from hoopmart.errors import ConvergenceError
from hoopmart.functions.scalars import any_null, double_literal
from hoopmart.model import FACT_KEY, Table
from hoopmart.operators.frames import aggregate
from hoopmart.sources.tables import literal_table

# Hold out every fifth player so that models can be evaluated on unseen players.
HOLDOUT_CONDITION = "player_id % 5 = 0"

MINUTES_PER_GAME = 48
MINUTES_FEATURES = ("gp", "gs", "fga", "fta", "reb", "ast", "pf")
PLAUSIBLE_MINUTES = f"coalesce(min > 0 AND min <= {MINUTES_PER_GAME}L * gp, false)"

# Status model features as (expression, min, max). Each is clamped so that outliers cannot dominate the fit.
STATUS_FEATURES = {
    "debut": ("from_year", 1940, 2100),
    "games": ("games", 0, 2000),
    "log_games": ("ln(games + 1L)", 0, 8),
    "minutes_per_game": ("minutes_per_game", 0, MINUTES_PER_GAME),
    "points_per_game": ("points_per_game", 0, 60),
}
MIN_PROBABILITY = 1e-4
MAX_PASSES = 100

WEIGHTS = Table("weights", {"input": "string", "weight": "double"})


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def score(self) -> str:
        """Return a SQL expression for the intercept plus the weighted sum of a row's features."""
        terms = [
            f"`{column}` * {double_literal(weight)}"
            for column, weight in self.weights.items()
        ]
        return f"({' + '.join([double_literal(self.intercept), *terms])})"

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as ``WEIGHTS`` rows, storing the intercept with a null ``input``."""
        return literal_table(
            spark, WEIGHTS, [(None, self.intercept), *self.weights.items()]
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "LinearModel":
        weights = dict(df.collect())
        intercept = weights.pop(None)
        return cls(weights, intercept)


def build_minutes_examples(facts: DataFrame) -> DataFrame:
    """Return career rows with complete features, each with a ``role``: ``training``, ``holdout`` or ``imputed``."""
    complete = facts.filter(
        f"gp > 0 AND NOT {any_null(['player_id', *MINUTES_FEATURES])}"
    )
    role = f"CASE WHEN NOT {PLAUSIBLE_MINUTES} THEN 'imputed' WHEN {HOLDOUT_CONDITION} THEN 'holdout' ELSE 'training' END"
    return complete.selectExpr(*FACT_KEY, "min", *MINUTES_FEATURES, f"{role} AS role")


def fit_minutes_model(examples: DataFrame) -> LinearModel:
    """Fit least squares with no intercept. Rows are weighted by 1 / games because errors grow with career length."""
    training = examples.filter("role = 'training'").selectExpr(
        "min AS label", "1 / gp AS weight", *MINUTES_FEATURES
    )
    label_varies, minutes_per_game = training.selectExpr(
        "min(label) < max(label)", "sum(label) / sum(gp)"
    ).first()
    if not label_varies:
        return LinearModel({"gp": minutes_per_game or MINUTES_PER_GAME / 2})
    return _fit_irls(
        training,
        list(MINUTES_FEATURES),
        family="gaussian",
        weightCol="weight",
        fitIntercept=False,
    )


def predict_minutes(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Predict minutes for non-training examples, clamped between 0 and the maximum for their games played."""
    return examples.filter("role <> 'training'").selectExpr(
        *FACT_KEY,
        "role",
        "IF(role = 'holdout', min, NULL) AS actual_minutes",
        f"{_clamp(model.score(), 0, f'{MINUTES_PER_GAME}D * gp')} AS estimated_minutes",
    )


def build_status_examples(players: DataFrame, facts: DataFrame) -> DataFrame:
    """Build one row per player with the status model's features and a ``training`` flag.

    Null features are filled with 0 and paired with a missing-value indicator so the model can learn from missingness.
    """
    careers = aggregate(
        facts,
        ["player_id"],
        "max(gp) AS games",
        f"max(IF({PLAUSIBLE_MINUTES}, try_divide(min, gp), NULL)) AS minutes_per_game",
        "max(IF(gp > 0, try_divide(pts, gp), NULL)) AS points_per_game",
    )
    return players.join(careers, "player_id", "left").selectExpr(
        "player_id",
        "roster_status",
        f"coalesce(roster_status IN (0, 1), false) AND NOT {HOLDOUT_CONDITION} AS training",
        *(
            f"IF({expr} IS NULL, 0D, {_clamp(expr, *bounds)}) AS {name}"
            for name, (expr, *bounds) in STATUS_FEATURES.items()
        ),
        *(
            f"double({expr} IS NULL) AS no_{name}"
            for name, (expr, *_) in STATUS_FEATURES.items()
        ),
    )


def fit_status_model(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression. ``examples`` is scanned several times, so it should be materialized."""
    training = examples.filter("training").selectExpr(
        "*", "double(roster_status) AS label"
    )
    active_count, inactive_count = training.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not active_count or not inactive_count:
        return LinearModel({}, math.log((active_count + 1) / (inactive_count + 1)))
    return _fit_irls(
        training,
        [*STATUS_FEATURES, *(f"no_{name}" for name in STATUS_FEATURES)],
        family="binomial",
    )


def predict_status(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Predict the probability of being active for players outside the training set."""
    probability = _clamp(
        f"1 / (1 + exp(-{model.score()}))",
        f"{MIN_PROBABILITY}D",
        f"1 - {MIN_PROBABILITY}D",
    )
    return examples.filter("NOT training").selectExpr(
        "player_id", "roster_status", f"{probability} AS active_probability"
    )


def _fit_irls(
    training: DataFrame, feature_columns: list[str], **settings: object
) -> LinearModel:
    """Fit a GLM by iteratively reweighted least squares. A small L2 penalty handles collinear features."""
    assembled = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(training)
    model = GeneralizedLinearRegression(
        regParam=1e-3, maxIter=MAX_PASSES, tol=1e-4, **settings
    ).fit(assembled)
    if model.summary.numIterations >= MAX_PASSES:
        raise ConvergenceError(f"the weights had not settled after {MAX_PASSES} passes")
    return LinearModel(
        dict(zip(feature_columns, model.coefficients.toArray().tolist(), strict=True)),
        model.intercept,
    )


def _clamp(expr: str, least: object, most: object) -> str:
    return f"least(greatest({expr}, {least}), {most})"
