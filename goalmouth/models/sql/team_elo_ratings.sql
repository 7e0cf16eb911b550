WITH RECURSIVE dated AS MATERIALIZED (
    SELECT team_id, opponent_id, (1 + sign(scored - conceded)) / 2 AS score,
           dense_rank() OVER (ORDER BY date_trunc('month', ko_ts)) AS month
    FROM results WHERE date_unix IS NOT NULL
),
ratings(month, team_id, rating) AS (
    SELECT DISTINCT 0, team_id, 1500::DOUBLE FROM dated
    UNION ALL
    SELECT r.month + 1, r.team_id,
           r.rating + coalesce(sum(20 * (score - 1 / (1 + pow(10, (o.rating - r.rating) / 400)))),
               0)
    FROM ratings r
    LEFT JOIN dated d ON d.team_id = r.team_id AND d.month = r.month + 1
    LEFT JOIN ratings o ON o.team_id = d.opponent_id
    WHERE r.month < (SELECT max(month) FROM dated)
    GROUP BY r.month, r.team_id, r.rating
)
SELECT team_id, matches, arg_max(rating, month) AS rating, max(rating) AS peak
FROM ratings JOIN (SELECT team_id, count(*) AS matches FROM dated GROUP BY ALL) USING (team_id)
GROUP BY team_id, matches
