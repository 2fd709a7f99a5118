"""Fuzzy matching of player names within an edit distance of one."""

from pyspark.sql import DataFrame

from hoopmart.operators.frames import aggregate, lookup_join, union_by_name
from hoopmart.runtime import materialize, materialize_as_table, get_task_slots

# Players who share a name are salted into blocks of about this size to spread pair generation across tasks.
NAMES_PER_BLOCK = 64

PARTS_PER_NAME = 3
FEW_SPELLINGS = 12


def find_similar_names(players: DataFrame) -> DataFrame:
    """Return all pairs of players with the same first season whose names differ by at most one code point.

    Names are normalized to lower case and single spaces. Matching runs on distinct spellings, and only
    the matched spellings are joined back to players.
    """
    normalized = players.selectExpr(
        "player_id",
        "from_year",
        "trim(regexp_replace(lower(display_first_last), ' +', ' ')) AS name",
        "xxhash64(from_year, name) AS spelling",
    )
    player_names = materialize(
        normalized.filter("from_year IS NOT NULL AND name RLIKE '[^0-9]'")
    )

    duplicate_names = materialize_as_table(
        aggregate(player_names, ["spelling"], "count(*) AS bearers")
        .filter("bearers > 1")
        .selectExpr(
            "spelling AS other_spelling", f"ceil(bearers / {NAMES_PER_BLOCK}) AS blocks"
        )
    )
    matches = union_by_name(
        [
            duplicate_names.selectExpr("other_spelling AS spelling", "other_spelling"),
            _find_one_edit_pairs(player_names),
        ]
    )
    other_players = player_names.selectExpr(
        "spelling AS other_spelling", "struct(player_id, from_year, name) AS other"
    )
    salted_players = lookup_join(
        other_players, duplicate_names, ["other_spelling"]
    ).selectExpr(
        "other_spelling",
        "pmod(xxhash64(other.player_id), coalesce(blocks, 1)) AS block",
        "other",
    )
    candidate_pairs = (
        player_names.join(
            lookup_join(matches, duplicate_names, ["other_spelling"]), "spelling"
        )
        .selectExpr("*", "explode(sequence(0L, coalesce(blocks, 1) - 1)) AS block")
        .repartition(get_task_slots(players.sparkSession), "other_spelling", "block")
        .join(salted_players, ["other_spelling", "block"])
        .filter(
            "from_year = other.from_year AND (spelling <> other_spelling OR player_id < other.player_id)"
        )
    )
    # Hashes can collide, so verify each candidate pair against the actual names.
    return candidate_pairs.selectExpr(
        "least(player_id, other.player_id) AS player_id",
        "greatest(player_id, other.player_id) AS other_player_id",
        "from_year",
        "levenshtein(name, other.name, 1) AS edits",
    ).filter("edits >= 0")


def _find_one_edit_pairs(player_names: DataFrame) -> DataFrame:
    """Return the pairs of spellings with an edit distance of exactly one.

    A single edit affects only one third of a name, so each spelling is indexed by blocking keys (``frame``)
    that each mask out one third. Most keys have one spelling, or few enough to compare pairwise. Skewed keys,
    caused by common first or last names, are subdivided by also indexing every single-character deletion
    within the masked third, so that only near matches are joined.
    """
    # When two names differ in length, both are split at the shorter name's segment boundaries.
    segments = (
        player_names.selectExpr("spelling", "from_year", "name")
        .distinct()
        .selectExpr("*", "explode(array(length(name), length(name) - 1)) AS size")
        .selectExpr("*", f"explode(sequence(0, {PARTS_PER_NAME - 1})) AS part")
        .selectExpr(
            "spelling",
            "name",
            "size",
            f"int(part * size DIV {PARTS_PER_NAME}) AS head",
            f"size - int((part + 1) * size DIV {PARTS_PER_NAME}) AS tail",
            "xxhash64(from_year, size, part, left(name, head), right(name, tail)) AS frame",
        )
    )
    key_counts = aggregate(
        segments,
        ["frame"],
        "count(*) AS spellings",
        "bool_or(length(name) = size) AS has_shorter",
    )
    shared_keys = key_counts.filter("spellings > 1 AND has_shorter").selectExpr(
        "frame", f"spellings > {FEW_SPELLINGS} AS crowded"
    )

    deletion_expr = (
        "IF(gap = head, name, concat(left(name, gap - 1), substr(name, gap + 1)))"
    )
    blocking_index = materialize_as_table(
        lookup_join(segments, shared_keys, ["frame"], "inner")
        .selectExpr(
            "*",
            "explode(sequence(head, IF(crowded, length(name) - tail, head))) AS gap",
        )
        .selectExpr(
            f"xxhash64(frame, IF(crowded, {deletion_expr}, NULL)) AS file",
            "spelling",
            "name",
        )
    )
    candidate_pairs = blocking_index.join(
        blocking_index.toDF("file", "other_spelling", "other_name"), "file"
    )
    matched = candidate_pairs.filter(
        "spelling < other_spelling AND levenshtein(name, other_name, 1) = 1"
    )
    return matched.selectExpr("spelling", "other_spelling").distinct()
