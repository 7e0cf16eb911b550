SELECT player_id, known_as AS name, count(*) FILTER (role = 'goal') AS goals,
       count(*) FILTER (role = 'assist') AS assists, count(*) AS involvements,
       rank() OVER (ORDER BY count(*) DESC) AS rank
FROM credits LEFT JOIN players USING (player_id)
GROUP BY player_id, known_as
