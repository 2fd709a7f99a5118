SELECT table_name, player_id, league_id, team_id, if(bool_or(is_stored), 'extra_in_db', 'missing_in_db') AS side
FROM table_keys
GROUP BY ALL
HAVING count(DISTINCT is_stored) = 1
