SELECT team_id, name, count(*) AS played, count(*) FILTER (earned = 3) AS won,
       count(*) FILTER (earned = 1) AS drawn, count(*) FILTER (earned = 0) AS lost,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
       coalesce(sum(own_xg), 0) AS xg_for, coalesce(sum(other_xg), 0) AS xg_against
FROM results LEFT JOIN teams USING (team_id)
GROUP BY ALL
