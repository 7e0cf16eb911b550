SELECT player_id, sum(own)::BIGINT AS goals,
       count(*) FILTER (earned > otherwise) AS decisive_matches,
       sum(earned - otherwise)::BIGINT AS points_won
FROM (
    SELECT player_id, earned, count(*) AS own,
           CASE sign(scored - count(*) - conceded) WHEN 1 THEN 3
               WHEN 0 THEN 1 ELSE 0 END AS otherwise
    FROM goals JOIN results USING (match_id, side)
    WHERE home_listed = homegoalcount AND away_listed = awaygoalcount AND player_id <> -1
      AND extra IS DISTINCT FROM '(OG)'
    GROUP BY match_id, side, player_id, earned, scored, conceded
)
GROUP BY player_id
