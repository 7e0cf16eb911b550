SELECT player_id, count(*) AS winning_goals, count(*) FILTER (minute >= 90) AS late_winners
FROM (
    SELECT * FROM goals
    WHERE status = 'complete' AND homegoalcount >= 0 AND awaygoalcount >= 0
      AND if(side = 'home', homegoalcount > awaygoalcount, awaygoalcount > homegoalcount)
    QUALIFY count(*) OVER (PARTITION BY match_id) = greatest(homegoalcount, awaygoalcount)
        AND bool_and(readable) OVER (PARTITION BY match_id)
        AND row_number() OVER (PARTITION BY match_id ORDER BY goal_no)
            = least(homegoalcount, awaygoalcount) + 1
)
WHERE player_id <> -1 AND extra IS DISTINCT FROM '(OG)'
GROUP BY player_id
