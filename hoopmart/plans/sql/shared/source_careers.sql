-- Career rows and season lines put together again from their values.
SELECT kind, payload_seq, row_no, count(code) = 0 AS valid,
    any_value(whole) FILTER (field = 'PLAYER_ID') AS player_id,
    any_value(text) FILTER (field = 'LEAGUE_ID') AS league_id,
    any_value(whole) FILTER (field = 'TEAM_ID') AS team_id,
    any_value(whole) FILTER (field = 'GP')::INTEGER AS gp,
    any_value(whole) FILTER (field = 'GS')::INTEGER AS gs,
    any_value(fraction) FILTER (field = 'MIN') AS min,
    any_value(whole) FILTER (field = 'FGM')::INTEGER AS fgm,
    any_value(whole) FILTER (field = 'FGA')::INTEGER AS fga,
    any_value(fraction) FILTER (field = 'FG_PCT') AS fg_pct,
    any_value(whole) FILTER (field = 'FG3M')::INTEGER AS fg3m,
    any_value(whole) FILTER (field = 'FG3A')::INTEGER AS fg3a,
    any_value(fraction) FILTER (field = 'FG3_PCT') AS fg3_pct,
    any_value(whole) FILTER (field = 'FTM')::INTEGER AS ftm,
    any_value(whole) FILTER (field = 'FTA')::INTEGER AS fta,
    any_value(fraction) FILTER (field = 'FT_PCT') AS ft_pct,
    any_value(whole) FILTER (field = 'OREB')::INTEGER AS oreb,
    any_value(whole) FILTER (field = 'DREB')::INTEGER AS dreb,
    any_value(whole) FILTER (field = 'REB')::INTEGER AS reb,
    any_value(whole) FILTER (field = 'AST')::INTEGER AS ast,
    any_value(whole) FILTER (field = 'STL')::INTEGER AS stl,
    any_value(whole) FILTER (field = 'BLK')::INTEGER AS blk,
    any_value(whole) FILTER (field = 'TOV')::INTEGER AS tov,
    any_value(whole) FILTER (field = 'PF')::INTEGER AS pf,
    any_value(whole) FILTER (field = 'PTS')::INTEGER AS pts,
    any_value(text) FILTER (field = 'SEASON_ID') AS season_id
FROM source_values
WHERE kind NOT IN ('roster', 'page')
GROUP BY ALL
