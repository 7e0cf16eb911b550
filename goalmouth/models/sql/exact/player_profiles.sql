SELECT player_id, 90 * sum(goals) / sum(minutes) AS x, 90 * sum(assists) / sum(minutes) AS y
FROM seasons GROUP BY player_id HAVING sum(minutes) >= 900
