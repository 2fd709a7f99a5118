import numpy as np
import pytest

from hoopmart.errors import ConvergenceError
from hoopmart.model import FACTS
from hoopmart.operators import profiles, regression
from hoopmart.operators.neighbours import find_nearest_neighbours
from hoopmart.operators.profiles import PROFILE_STATS
from hoopmart.plans import learning
from hoopmart.sources.store import Store, open_star
from tests.building import frame
from tests.comparing import bag, run_sql

PROFILE_SCHEMA = ", ".join(
    [
        "player_id bigint",
        "minutes double",
        *(f"{stat} double" for stat in PROFILE_STATS),
    ]
)


def expected_profiles(data_dir):
    """Return the sorted IDs and per-36-minute profiles of players with at least 500 minutes."""
    rate_exprs = ", ".join(
        f"36 * sum({stat}) / sum(min) AS {stat}" for stat in PROFILE_STATS
    )
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in ("player_id", *PROFILE_STATS)
    )
    query = f"""SELECT player_id, {rate_exprs} FROM {FACTS.name} WHERE {not_null_filter} AND isfinite(min) AND min > 0
                    GROUP BY player_id HAVING sum(min) >= 500 ORDER BY player_id"""
    table = run_sql(query, data_dir)
    return table["player_id"].to_pylist(), np.column_stack(
        [table[stat] for stat in PROFILE_STATS]
    )


def make_profiles_df(spark, points):
    return frame(
        spark,
        PROFILE_SCHEMA,
        [(player_id, 500.0, *point) for player_id, point in enumerate(points.tolist())],
    )


def assert_nearest_neighbours(actual_df, ids, points, k=5):
    """Assert that the neighbours match a brute-force search over all pairwise distances."""
    index_by_id = {player_id: index for index, player_id in enumerate(ids)}
    neighbours_by_id = {player_id: [] for player_id in ids}
    for player_id, rank, neighbour_id, distance in sorted(actual_df.collect()):
        neighbours_by_id[player_id].append((distance, neighbour_id))
        assert rank == len(neighbours_by_id[player_id])
    for player_id, neighbours in neighbours_by_id.items():
        distances = np.linalg.norm(points - points[index_by_id[player_id]], axis=1)
        neighbour_ids = [neighbour_id for _, neighbour_id in neighbours]
        assert (
            neighbours == sorted(neighbours)
            and len({player_id, *neighbour_ids}) == len(neighbour_ids) + 1
        )
        assert np.allclose(
            [distance for distance, _ in neighbours],
            distances[[index_by_id[neighbour_id] for neighbour_id in neighbour_ids]],
        )
        assert [distance for distance, _ in neighbours] == pytest.approx(
            np.sort(distances)[1 : k + 1].tolist()
        )


def test_similar_players_are_exact_nearest_neighbours(spark, any_tables):
    assert_nearest_neighbours(
        learning.similar_players(spark, any_tables), *expected_profiles(any_tables)
    )


@pytest.mark.parametrize("size", [1, 4, 6000])
def test_neighbours_are_exact_with_duplicates_ties_and_outliers(spark, size):
    rng = np.random.default_rng(size)
    points = rng.standard_cauchy((size, 6))
    points[: size // 2] = rng.integers(3, size=(size // 2, 6))
    points[: size // 3] = 1
    assert_nearest_neighbours(
        find_nearest_neighbours(
            make_profiles_df(spark, points), "player_id", PROFILE_STATS, 5
        ),
        range(size),
        points,
    )


def test_archetype_clusters_converge_and_saved_model_is_reusable(
    spark, any_tables, delivered, output
):
    ids, points = expected_profiles(any_tables)
    result = (
        learning.player_archetypes(spark, any_tables, output)
        .orderBy("player_id")
        .toPandas()
    )
    assert list(result.player_id) == ids
    if not ids:
        return

    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [scaled[result.archetype == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(scaled[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(ids)), result.archetype]
    )
    assert (distances.argmin(axis=1) == result.archetype).mean() >= 0.97
    assert (result.distance**2).mean() <= 1.5 or any_tables != delivered

    saved_model = profiles.Styles.from_table(
        Store(spark, output).current().read(profiles.STYLES)
    )
    reassigned = (
        saved_model.assign(make_profiles_df(spark, points))
        .orderBy("player_id")
        .toPandas()
    )
    assert np.allclose(reassigned.distance, distances.min(axis=1))


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_uses_one_cluster_per_distinct_profile(spark, distinct):
    points = np.zeros((30_000, 6))
    points[:distinct, 0] = np.arange(distinct)
    _, assignments_df = profiles.fit_style_clusters(make_profiles_df(spark, points))
    cluster_count, max_distance = assignments_df.selectExpr(
        "count(DISTINCT archetype)", "max(distance)"
    ).first()
    assert cluster_count == distinct and max_distance < 1e-9


@pytest.mark.parametrize(
    ("job", "module", "passes"),
    [
        (learning.player_archetypes, profiles, 0),
        (learning.predict_roster_status, regression, 2),
    ],
)
def test_unconverged_fit_raises_and_saves_nothing(
    spark, delivered, output, monkeypatch, job, module, passes
):
    monkeypatch.setattr(module, "MAX_PASSES", passes)
    with pytest.raises(ConvergenceError):
        job(spark, delivered, output)
    assert not Store(spark, output).versions()


def test_outlier_scores_match_squared_mahalanobis_distance(spark, delivered):
    ids, points = expected_profiles(delivered)
    centred = points - points.mean(axis=0)
    scores = (centred @ np.linalg.inv(np.cov(points.T, bias=True)) * centred).sum(
        axis=1
    )
    expected = {
        player_id: score
        for player_id, score in zip(ids, scores, strict=True)
        if score > 22.5
    }

    assert expected
    outliers_df = learning.stat_outliers(spark, delivered)
    assert {row.player_id: row.score for row in outliers_df.collect()} == pytest.approx(
        expected
    )
    rescaled_outliers_df = profiles.find_outlier_profiles(
        make_profiles_df(spark, points * [1e9, 1, 1e-9, 1, 1, 1])
    )
    assert {
        ids[row.player_id]: row.score for row in rescaled_outliers_df.collect()
    } == pytest.approx(expected)


def test_singular_covariance_returns_no_outliers(spark, empty):
    points = np.random.default_rng(0).standard_cauchy((500, 6))
    points[:, 5] = points[:, 0] + 2 * points[:, 1]
    assert profiles.find_outlier_profiles(make_profiles_df(spark, points)).isEmpty()
    assert learning.stat_outliers(spark, empty).isEmpty()


def test_imputed_minutes_outperform_per_game_baseline(spark, delivered):
    examples = regression.build_minutes_examples(
        open_star(spark, delivered).facts
    ).toPandas()
    training = examples[examples.role == "training"]
    holdout = examples[examples.role == "holdout"]
    baseline_mae = (
        (holdout["min"] - holdout.gp * training["min"].sum() / training.gp.sum())
        .abs()
        .mean()
    )

    result = (
        learning.impute_minutes(spark, delivered).where("role = 'holdout'").toPandas()
    )
    assert len(result) == len(holdout) >= 200 and (result.player_id % 5 == 0).all()
    assert (
        result.actual_minutes - result.estimated_minutes
    ).abs().mean() <= 0.6 * baseline_mae


def test_active_probabilities_meet_auc_threshold_and_beat_baseline_log_loss(
    spark, delivered
):
    result = (
        learning.predict_roster_status(spark, delivered)
        .where("roster_status IN (0, 1)")
        .toPandas()
    )
    is_active = (result.roster_status == 1).to_numpy()
    probabilities = result.active_probability.to_numpy()

    def log_loss(predicted):
        return -np.log(np.where(is_active, predicted, 1 - predicted)).mean()

    assert (
        np.sign(probabilities[is_active, None] - probabilities[~is_active]).mean() + 1
    ) / 2 >= 0.7
    assert log_loss(probabilities) < log_loss(is_active.mean())


def test_saved_models_reproduce_valid_predictions(spark, any_tables, tmp_path):
    star = open_star(spark, any_tables)
    minutes_dir = str(tmp_path / "minutes")
    status_dir = str(tmp_path / "status")
    minutes_df = learning.impute_minutes(spark, any_tables, minutes_dir)
    status_df = learning.predict_roster_status(spark, any_tables, status_dir)

    def load_model(model_dir):
        return regression.LinearModel.from_table(
            Store(spark, model_dir).current().read(regression.WEIGHTS)
        )

    assert all(0 <= row.estimated_minutes < np.inf for row in minutes_df.collect())
    assert all(0 < row.active_probability < 1 for row in status_df.collect())
    assert bag(
        regression.predict_minutes(
            regression.build_minutes_examples(star.facts), load_model(minutes_dir)
        )
    ) == bag(minutes_df)
    examples_df = regression.build_status_examples(star.players, star.facts)
    assert bag(regression.predict_status(examples_df, load_model(status_dir))) == bag(
        status_df
    )


def test_holdout_labels_do_not_leak_into_training(spark, delivered):
    star = open_star(spark, delivered)
    halved_minutes_df = star.facts.selectExpr(
        "* EXCEPT (min)", "IF(player_id % 5 = 0, min / 2, min) AS min"
    )
    flipped_status_df = star.players.selectExpr(
        "* EXCEPT (roster_status)",
        "IF(player_id % 5 = 0, 1 - roster_status, roster_status) AS roster_status",
    )

    minutes_models = [
        regression.fit_minutes_model(regression.build_minutes_examples(facts_df))
        for facts_df in (star.facts, halved_minutes_df)
    ]
    status_models = [
        regression.fit_status_model(
            regression.build_status_examples(players_df, star.facts)
        )
        for players_df in (star.players, flipped_status_df)
    ]
    assert minutes_models[0].weights == pytest.approx(minutes_models[1].weights)
    assert status_models[0].weights == pytest.approx(status_models[1].weights)
