"""Display labels for players and teams in tables and reports."""

# Report labels for a team with no abbreviation and for team 0, respectively.
UNKNOWN_TEAM = "UNKNOWN"
UNASSIGNED_TEAM = "UNKNOWN_OR_UNASSIGNED"


def display_name(first_last: str, last_comma_first: str, player_id: str) -> str:
    """Return the first non-null form of a player's name, falling back to the player ID."""
    return f"coalesce({first_last}, {last_comma_first}, string({player_id}))"


def team_label(
    team_id: str = "current_team_id", abbreviation: str = "team_abbreviation"
) -> str:
    """Return the team abbreviation, falling back to the team ID."""
    return f"coalesce({abbreviation}, string({team_id}))"


def summary_team_label(
    team_id: str = "current_team_id", abbreviation: str = "team_abbreviation"
) -> str:
    """Like ``team_label``, but return ``UNASSIGNED_TEAM`` for team 0, which holds players with no team."""
    return (
        f"IF({team_id} = 0, '{UNASSIGNED_TEAM}', {team_label(team_id, abbreviation)})"
    )


def fact_team_label(abbreviation: str = "team_abbreviation") -> str:
    """Return the career row's own team abbreviation, falling back to ``UNKNOWN_TEAM``."""
    return f"coalesce({abbreviation}, '{UNKNOWN_TEAM}')"
