WITH chances AS (
    SELECT *, exp(-own_xg) * pow(own_xg, n) / factorial(n) AS own,
           exp(-other_xg) * pow(other_xg, n) / factorial(n) AS other
    FROM (
        SELECT *, unnest(range(21))::INT AS n FROM results
        WHERE competition_id IS NOT NULL AND own_xg > 0 AND other_xg > 0
    )
)
SELECT competition_id, team_id, count(*) FILTER (n = 0) AS matches,
       (sum(earned) FILTER (n = 0))::BIGINT AS points,
       sum(own * (3 * at_most - 2 * other)) AS expected_points,
       (sum(scored) FILTER (n = 0))::BIGINT AS goals, sum(own_xg) FILTER (n = 0) AS xg
FROM (SELECT *, sum(other) OVER (PARTITION BY match_id, team_id ORDER BY n) AS at_most FROM chances)
GROUP BY ALL
