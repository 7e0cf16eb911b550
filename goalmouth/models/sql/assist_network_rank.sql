WITH RECURSIVE links AS MATERIALIZED (
    SELECT player_id AS source, assist_player_id AS target,
           count(*) OVER (PARTITION BY player_id) AS outgoing
    FROM goals
    WHERE player_id <> assist_player_id AND -1 NOT IN (player_id, assist_player_id)
      AND extra IS DISTINCT FROM '(OG)'
),
linked AS MATERIALIZED (
    SELECT player_id, count(*) OVER () AS n, player_id NOT IN (SELECT source FROM links) AS dangling
    FROM (SELECT source AS player_id FROM links UNION SELECT target FROM links)
),
scores(step, player_id, n, dangling, score) AS (
    SELECT 0, *, 1 / n FROM linked
    UNION ALL
    SELECT step + 1, player_id, n, dangling,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(dangling, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score / outgoing) AS received FROM links JOIN scores
            ON player_id = source
        GROUP BY target
    ) ON target = player_id
    WHERE step < 20
)
SELECT player_id, (SELECT count(*) FROM links WHERE target = player_id) AS assists, score
FROM scores
WHERE step = 20
