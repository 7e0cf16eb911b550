SELECT competition_id, team_id, count(*) AS played, count(*) FILTER (earned = 3) AS won,
       count(*) FILTER (earned = 1) AS drawn, count(*) FILTER (earned = 0) AS lost,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
       sum(earned)::BIGINT AS points,
       rank() OVER (
           PARTITION BY competition_id
           ORDER BY sum(earned) DESC, sum(scored - conceded) DESC, sum(scored) DESC
       ) AS place
FROM results
WHERE competition_id IS NOT NULL
GROUP BY competition_id, team_id
