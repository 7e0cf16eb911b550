SELECT goals.competition_id, side, count(*) AS scored_first, count(*) FILTER (earned = 3) AS won,
       count(*) FILTER (earned = 1) AS drawn, count(*) FILTER (earned = 0) AS lost,
       avg(minute) AS mean_minute
FROM goals JOIN results USING (match_id, side)
WHERE goal_no = 1 AND goals.competition_id IS NOT NULL
  AND home_listed = homegoalcount AND away_listed = awaygoalcount
  AND match_id NOT IN (SELECT match_id FROM goals WHERE NOT readable)
GROUP BY ALL
