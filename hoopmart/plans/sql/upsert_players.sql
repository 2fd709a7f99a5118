SELECT *, if(player_id IN (SELECT player_id FROM players), 'replaced', 'inserted') AS action FROM newest_players
UNION ALL
SELECT *, 'kept' FROM players ANTI JOIN newest_players USING (player_id)
