SELECT player_a, player_b, count(*) FILTER (assist_player_id = player_a) AS a_to_b,
       count(*) FILTER (assist_player_id = player_b) AS b_to_a, count(*) AS goals,
       count(DISTINCT match_id) AS matches, max(date_unix) AS last_kickoff
FROM (
    SELECT *, least(player_id, assist_player_id) AS player_a,
           greatest(player_id, assist_player_id) AS player_b
    FROM goals
    WHERE player_id <> assist_player_id AND -1 NOT IN (player_id, assist_player_id)
      AND extra IS DISTINCT FROM '(OG)'
)
GROUP BY ALL
