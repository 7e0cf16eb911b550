SELECT known_as AS name, count(*) AS players, count(*) FILTER (scored > 0) AS scorers,
       sum(scored)::BIGINT AS goals,
       first(player_id ORDER BY scored DESC, player_id) AS top_player_id,
       max(scored) AS top_goals
FROM (
    SELECT player_id, known_as, count(match_id) AS scored
    FROM players LEFT JOIN goals USING (player_id) GROUP BY ALL
)
WHERE known_as IS NOT NULL
GROUP BY known_as
HAVING count(*) > 1
