SELECT competition_id,
       row_number() OVER (PARTITION BY competition_id ORDER BY count(*) DESC, player_id)::INT
           AS place,
       player_id, known_as AS name, count(*) AS goals
FROM goals LEFT JOIN players USING (player_id)
WHERE player_id <> -1 AND competition_id IS NOT NULL
GROUP BY competition_id, player_id, known_as
QUALIFY place <= 5
