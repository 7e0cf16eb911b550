SELECT position, row_number() OVER (PARTITION BY position ORDER BY per_90 DESC, player_id)::INT
    AS place,
       player_id, known_as AS name, age, minutes, involvements, per_90
FROM (
    SELECT player_id, sum(minutes)::BIGINT AS minutes, sum(goals + assists)::BIGINT AS involvements,
           90 * sum(goals + assists) / sum(minutes) AS per_90
    FROM seasons GROUP BY player_id
)
JOIN players USING (player_id)
WHERE minutes >= 900 AND age BETWEEN 1 AND 23 AND position <> ''
QUALIFY place <= 20
