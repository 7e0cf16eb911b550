SELECT ['both', 'nationality', 'position', 'total'][grouping(nationality, position) + 1] AS level,
       nationality, position, count(*) AS goals, count(*) FILTER (extra = '(PG)') AS penalties,
       count(DISTINCT player_id) AS scorers
FROM goals JOIN players USING (player_id)
GROUP BY CUBE (nationality, position)
HAVING count(*) > 0
