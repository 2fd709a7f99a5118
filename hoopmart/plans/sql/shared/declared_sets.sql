-- The result sets that are read, with their required and their other known headers.
WITH fact AS (
    SELECT string_split('PLAYER_ID LEAGUE_ID TEAM_ID GP GS MIN FGM FGA FG_PCT FG3M FG3A FG3_PCT '
        || 'FTM FTA FT_PCT OREB DREB REB AST STL BLK TOV PF PTS', ' ') AS headers
)
SELECT kind, kind AS endpoint, 'commonallplayers' AS wanted_name,
    string_split('PERSON_ID DISPLAY_FIRST_LAST DISPLAY_LAST_COMMA_FIRST ROSTERSTATUS FROM_YEAR TO_YEAR '
        || 'TEAM_ID TEAM_CITY TEAM_NAME TEAM_ABBREVIATION GAMES_PLAYED_FLAG', ' ') AS required,
    ['PLAYERCODE', 'PLAYER_SLUG', 'TEAM_CODE', 'TEAM_SLUG', 'OTHERLEAGUE_EXPERIENCE_CH'] AS ignored
FROM (VALUES ('roster'), ('page')) AS rosters(kind)
UNION ALL SELECT 'career', 'career', 'careertotalsregularseason', headers, [] FROM fact
UNION ALL SELECT 'season', 'career', 'seasontotalsregularseason', list_append(headers, 'SEASON_ID'), [] FROM fact
UNION ALL SELECT 'call', 'call', 'careertotalsregularseason', headers, [] FROM fact
