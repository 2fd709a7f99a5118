"""Resample sources to target weights using entropy balancing (Hainmueller, 2012) in pure Spark SQL.

Sampling rates minimize the relative entropy from a uniform rate of 1, subject to each source's target
word count and a cap on repeats per document. The convex dual has one Lagrange multiplier per source (its
*tilt*), and a document's sampling rate is

    min(max_repeats, exp(tilt * size ** length_power))

With ``length_power`` 1 the entropy weights documents equally, so long documents absorb most of the
adjustment and are dropped first when downsampling. With 0 it weights words equally, which preserves each
source's length distribution.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from hoopmart.errors import ConvergenceError
from hoopmart.functions.scalars import double_literal
from hoopmart.llm.texts import WORD_PATTERN
from hoopmart.operators.frames import (
    aggregate,
    compute_once,
    top_n_per_group,
    null_safe_lookup_join,
)
from hoopmart.operators.ordered import (
    running_sum,
    with_row_number,
    with_running_aggregates,
)
from hoopmart.runtime import iterate, materialize_as_table

TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100
BOUNDARY_CANDIDATES = 32


class MixConfig(NamedTuple):
    """Configuration for mixing sources.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources default to 0, or a
    sequence assigned round-robin to the sources in code point order, nulls last. The target word count is
    ``share`` times that of the corpus. Each document is sampled at most ``max_repeats`` times, and any
    source's shortfall is redistributed to the others in proportion to their weights.
    """

    weights: DataFrame | Sequence[float]
    share: float = 1.0
    max_repeats: int = 3
    length_power: float = 1.0
    seed: int = 0

    @property
    def leverage(self) -> str:
        return f"pow(size, {double_literal(self.length_power)})"

    @property
    def rate(self) -> str:
        return f"""CASE WHEN target = 0 THEN 0
                        WHEN target >= {self.max_repeats} * source_size THEN {self.max_repeats}
                        ELSE least({self.max_repeats}, exp(tilt * {self.leverage})) END"""


def count_copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` per document.

    ``size`` is the word count of ``text``, or 0 for null text. ``copies`` is the rate rounded up or down so
    that each source is within half a document of its target. A null ``source`` forms its own group. The
    random draw depends only on the seed, ``doc_id`` (which may be null) and text, so results are
    deterministic and duplicate rows are rounded together as one large document. Empty input returns no rows.
    """
    sized_df = materialize_as_table(
        _with_word_counts(documents, config).drop("columns")
    )
    copies_df = _with_copies(sized_df, _build_sampling_plan(sized_df, config), config)
    return copies_df.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row, unchanged, according to ``count_copies``. Text is only joined to a per-source lookup."""
    sized_df = _with_word_counts(documents, config)
    copies_df = _with_copies(
        sized_df,
        _build_sampling_plan(materialize_as_table(sized_df.drop("columns")), config),
        config,
    )
    return copies_df.selectExpr("columns", "explode(array_repeat(0, copies))").select(
        "columns.*"
    )


def _with_word_counts(documents: DataFrame, config: MixConfig) -> DataFrame:
    df = documents.selectExpr("doc_id", "source", "text", "struct(*) AS columns")
    return compute_once(
        df,
        f"bigint(regexp_count(coalesce(text, ''), {WORD_PATTERN})) AS size",
        f"(shiftrightunsigned(xxhash64({config.seed}, doc_id, text), 12) + 0.5D) / {1 << 52} AS lot",
    ).drop("text")


def _with_sampling_rates(
    sized_df: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``rate`` and the Pareto sampling ``rank`` (Rosén, 1997) for rounding up, which is null for integer rates."""
    rates_df = compute_once(
        null_safe_lookup_join(sized_df, sources, ["source"]), f"{config.rate} AS rate"
    )
    return rates_df.selectExpr(
        "*", "ln(lot / (1 - lot)) - ln(rate % 1 / (1 - rate % 1)) AS rank"
    )


def _with_copies(sized_df: DataFrame, plan: DataFrame, config: MixConfig) -> DataFrame:
    round_up = "rank < first_close_rank OR array_contains(close_ranks_up, rank)"
    return _with_sampling_rates(sized_df, plan, config).selectExpr(
        "*", f"int(floor(rate)) + IF({round_up}, 1, 0) AS copies"
    )


def _build_sampling_plan(sized_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``source_size``, ``target``, ``tilt`` and the ranks to round up for each source."""
    histogram = materialize_as_table(
        aggregate(sized_df, ["source", "size"], "sum(size) AS words")
    )
    sources = _with_weights(
        aggregate(histogram, ["source"], "sum(words) AS source_size"), config.weights
    )
    tilts_df = _solve_tilts(
        histogram, _with_targets(materialize_as_table(sources), config), config
    )

    deficits = aggregate(
        null_safe_lookup_join(histogram, tilts_df, ["source"]),
        ["source"],
        f"max(target) - sum(words * floor({config.rate})) AS owed",
        "avg(size) AS usual_size",
    )
    candidates = _with_sampling_rates(sized_df, tilts_df, config).filter(
        "rank IS NOT NULL"
    )
    rounding_df = _select_round_up_ranks(
        aggregate(candidates, ["source", "rank"], "sum(size) AS words"),
        materialize_as_table(deficits),
    )
    return materialize_as_table(
        null_safe_lookup_join(tilts_df, rounding_df, ["source"])
    )


def _select_round_up_ranks(candidates: DataFrame, deficits: DataFrame) -> DataFrame:
    """Select the ranks to round up per source: those below ``first_close_rank`` or in ``close_ranks_up``.

    Documents are rounded up in rank order while the remaining word deficit (``owed``) covers at least half
    of each. A local search then refines the decisions nearest the cutoff: each trial flips at most one of
    them, then greedily flips any others that reduce the error, longest first. The trial with the smallest
    absolute error is kept.
    """
    cumulative_df = with_running_aggregates(
        candidates, ["source"], ["rank"], before=running_sum("words")
    ).fillna(0, "before")
    excess_df = null_safe_lookup_join(cumulative_df, deficits, ["source"]).selectExpr(
        "*", "before + words / 2 - owed AS excess"
    )
    near_cutoff_df = excess_df.filter(
        f"abs(excess) - words / 2 <= {BOUNDARY_CANDIDATES} * usual_size"
    )
    boundary_df = aggregate(
        top_n_per_group(
            near_cutoff_df, ["source"], ["abs(excess)", "rank"], BOUNDARY_CANDIDATES
        ),
        ["source"],
        "min(rank) AS first_close_rank",
        "max(owed) - min(before) - sum(IF(excess <= 0, words, 0)) AS miss",
        "sort_array(collect_list(struct(words, rank, IF(excess <= 0, words, -words) AS change)), false) AS calls",
    )
    trial_expr = """aggregate(
        sequence(0, size(calls) - 1),
        struct(miss + coalesce(get(calls, first).change, 0) AS miss, shiftleft(1L, first) AS turned),
        (state, n) -> IF(n != first AND abs(state.miss + calls[n].change) < abs(state.miss),
                         struct(state.miss + calls[n].change AS miss, state.turned | shiftleft(1L, n) AS turned),
                         state),
        state -> struct(abs(state.miss) AS miss, state.turned AS turned))"""
    best_trial_df = compute_once(
        boundary_df,
        f"array_min(transform(sequence(0, size(calls)), first -> {trial_expr})).turned AS turned",
    )
    round_up_ranks = (
        "filter(calls, (each, n) -> (each.change > 0) != (getbit(turned, n) = 1)).rank"
    )
    return best_trial_df.selectExpr(
        "source", "first_close_rank", f"{round_up_ranks} AS close_ranks_up"
    )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = aggregate(
            weights.filter("weight > 0"), ["source"], "double(sum(weight)) AS weight"
        )
        return null_safe_lookup_join(sources, source_weights, ["source"]).fillna(
            0, "weight"
        )
    numbered_df = with_row_number(
        sources.selectExpr("*", "source IS NULL AS is_null"), [], ["is_null", "source"]
    )
    literals = ", ".join(map(double_literal, weights))
    return numbered_df.selectExpr(
        *sources.columns,
        f"array({literals})[int((place - 1) % {len(weights)})] AS weight",
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate target word counts by water-filling: equal words per unit weight, capped at each source's limit.

    Sources saturate in order of limit per unit weight. Assuming the first n are saturated gives a candidate
    level for distributing the remaining words among the others. The highest candidate is the solution.
    """
    limit = f"double({config.max_repeats} * source_size)"
    total_words, total_weight = (
        double_literal(total or 0)
        for total in sources.groupBy().sum("source_size", "weight").first()
    )
    saturation_df = sources.filter("weight > 0").selectExpr(
        "*", f"{limit} / weight AS depth"
    )
    cumulative_df = with_running_aggregates(
        saturation_df,
        [],
        ["depth", "source"],
        spent=running_sum(limit),
        gone=running_sum("weight"),
    )
    level_expr = f"try_divide({double_literal(config.share)} * {total_words} - coalesce(spent, 0), {total_weight} - coalesce(gone, 0))"
    level = cumulative_df.selectExpr(f"coalesce(max({level_expr}), 0)").first()[0]
    return sources.selectExpr(
        "source",
        "source_size",
        f"least({limit}, {double_literal(level)} * weight) AS target",
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve for all tilts at once with Newton's method, using one aggregation over the size histogram per step.

    The dual's gradient is the sampled word count minus the target, and its Hessian is diagonal. Steps use
    the log of the word count, which is nearly linear in the tilt. A step that would leave the bracketing
    interval falls back to bisection.
    """
    source_cols = ["source", "source_size", "target"]

    def newton_step(state: DataFrame) -> DataFrame:
        rates_df = compute_once(
            null_safe_lookup_join(histogram, state, ["source"]),
            f"{config.rate} AS rate",
        )
        totals_df = aggregate(
            rates_df,
            [*source_cols, "tilt", "low", "high"],
            "sum(words * rate) AS taken",
            f"sum(IF(rate < {config.max_repeats}, words * rate * {config.leverage}, 0)) AS curvature",
        )
        return totals_df.selectExpr(
            *source_cols,
            "tilt AS current",
            f"abs(taken - target) <= {double_literal(TOLERANCE)} * target AS is_solved",
            "IF(taken < target, tilt, low) AS low",
            "IF(taken > target, tilt, high) AS high",
            "tilt - ln(try_divide(taken, target)) * try_divide(taken, curvature) AS newton",
        ).selectExpr(
            "* EXCEPT (current, newton)",
            "CASE WHEN is_solved THEN current WHEN low < newton AND newton < high THEN newton"
            " ELSE (low + high) / 2 END AS tilt",
        )

    step_counter = count()

    def has_converged(state: DataFrame) -> bool:
        if next(step_counter) > MAX_NEWTON_STEPS:
            raise ConvergenceError(
                f"the rates did not reach their targets in {MAX_NEWTON_STEPS} steps"
            )
        return state.filter("NOT is_solved").isEmpty()

    bound = "2 * abs(ln(try_divide(target, source_size)))"
    initial_state = targets.selectExpr(
        "*", "0D AS tilt", f"-{bound} AS low", f"{bound} AS high", "false AS is_solved"
    )
    return iterate(initial_state, newton_step, has_converged).select(
        *source_cols, "tilt"
    )
