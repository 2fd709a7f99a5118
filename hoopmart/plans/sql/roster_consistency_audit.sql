WITH judged AS (
    SELECT *, EXISTS (FROM facts WHERE facts.player_id = players.player_id AND gp > 0) AS has_games FROM players
)
SELECT player_id,
    unnest(list_distinct([
        if(upper(games_played_flag) = 'Y' AND NOT has_games, 'flag_without_games', NULL),
        if(upper(games_played_flag) = 'N' AND has_games, 'games_without_flag', NULL),
        if(from_year > to_year, 'years_reversed', NULL),
        if(roster_status = 1 AND (current_team_id IS NULL OR current_team_id = 0), 'active_without_team', NULL)
    ])) AS finding,
    display_first_last
FROM judged
