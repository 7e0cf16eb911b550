SELECT *, penalties / nullif(home_goals + away_goals, 0) AS penalty_share
FROM (
    SELECT player_id, count(*) FILTER (extra IS NULL) AS regular,
           count(*) FILTER (extra = '(PG)') AS penalties,
           count(*) FILTER (extra = '(OG)') AS own_goals,
           count(*) FILTER (extra NOT IN ('(PG)', '(OG)')) AS other,
           count(*) FILTER (extra IS DISTINCT FROM '(OG)' AND side = 'home') AS home_goals,
           count(*) FILTER (extra IS DISTINCT FROM '(OG)' AND side = 'away') AS away_goals
    FROM goals
    WHERE player_id <> -1
    GROUP BY player_id
)
