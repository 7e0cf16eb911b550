SELECT competition_id, player_id, count(*) FILTER (role = 'goal') AS goals,
       count(*) FILTER (role = 'assist') AS assists, count(*) AS involvements
FROM credits
GROUP BY ALL
