-- Pools spread outwards from every team whose id is below those of all its opponents.
WITH RECURSIVE met AS MATERIALIZED (SELECT DISTINCT team_id, opponent_id FROM results),
reached(team_id, origin) AS (
    SELECT team_id, team_id FROM met GROUP BY team_id HAVING team_id < min(opponent_id)
    UNION
    SELECT opponent_id, origin FROM reached JOIN met USING (team_id) WHERE opponent_id > origin
)
SELECT team_id, pool_id, count(*) OVER (PARTITION BY pool_id) AS pool_size, opponents
FROM (SELECT team_id, min(origin) AS pool_id FROM reached GROUP BY ALL)
JOIN (SELECT team_id, count(*) AS opponents FROM met GROUP BY ALL) USING (team_id)
