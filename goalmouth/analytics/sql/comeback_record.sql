WITH leaders AS (
    SELECT match_id, list(CASE WHEN margin > 0 THEN 'home' WHEN margin < 0 THEN 'away' END) AS sides
    FROM (
        SELECT match_id, sum(if(side = 'home', 1, -1)) OVER (PARTITION BY match_id ORDER BY goal_no)
            AS margin
        FROM goals
    )
    GROUP BY match_id
)
SELECT team_id, count(*) AS matches, count(*) FILTER (behind) AS trailed,
       count(*) FILTER (behind AND earned = 3) AS comeback_wins,
       count(*) FILTER (behind AND earned = 1) AS comeback_draws,
       count(*) FILTER (ahead) AS led, count(*) FILTER (ahead AND earned < 3) AS leads_lost
FROM (
    SELECT *, list_contains(sides, side) AS ahead,
           list_contains(sides, if(side = 'home', 'away', 'home')) AS behind
    FROM results LEFT JOIN leaders USING (match_id)
    WHERE match_id NOT IN (SELECT match_id FROM goals WHERE NOT readable)
      AND match_id IN (SELECT match_id FROM played
          WHERE home_listed = homegoalcount AND away_listed = awaygoalcount)
)
GROUP BY team_id
