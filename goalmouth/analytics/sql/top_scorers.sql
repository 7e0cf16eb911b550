SELECT count(*) AS goals_scored, known_as AS name
FROM goals JOIN players USING (player_id)
GROUP BY known_as
ORDER BY goals_scored DESC, name NULLS LAST
LIMIT 5
