WITH RECURSIVE members AS (
    SELECT DISTINCT league_id, player_id, (season_id, team_id) AS squad,
        min(player_id) OVER (PARTITION BY league_id) AS origin_id
    FROM response_careers
    WHERE kind = 'season' AND valid AND team_id <> 0 AND season_id IS NOT NULL
), mates AS (
    SELECT DISTINCT league_id, one.player_id, other.player_id AS mate
    FROM members AS one JOIN members AS other USING (league_id, squad)
), reached(league_id, player_id, separation) USING KEY (league_id, player_id) AS (
    SELECT DISTINCT league_id, origin_id, 0 FROM members
    UNION ALL
    SELECT DISTINCT mates.league_id, mate, reached.separation + 1
    FROM reached JOIN mates USING (league_id, player_id)
    ANTI JOIN recurring.reached AS known ON known.league_id = mates.league_id AND known.player_id = mate
)
SELECT DISTINCT league_id, player_id, origin_id, separation FROM members LEFT JOIN reached USING (league_id, player_id)
