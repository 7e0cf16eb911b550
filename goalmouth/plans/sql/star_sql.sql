SELECT year(ko_ts)::INT AS year, continent, position, count(*) AS goals,
       count(DISTINCT player_id) AS scorers, count(DISTINCT match_id) AS matches
FROM goals JOIN teams USING (team_id) JOIN players USING (player_id)
WHERE status = 'complete' AND date_unix IS NOT NULL
GROUP BY ALL
