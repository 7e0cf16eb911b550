SELECT match_id, goal_no, side, player_id, home_score, away_score,
       CASE WHEN goal_no = 1 THEN 'opener' WHEN margin < 0 THEN 'pulls_back'
           WHEN margin = 0 THEN 'equaliser'
            WHEN margin = 1 THEN 'go_ahead' ELSE 'extends' END AS effect
FROM (
    SELECT *, (count(*) FILTER (side = 'home') OVER w)::INT AS home_score,
           (count(*) FILTER (side = 'away') OVER w)::INT AS away_score,
           2 * count(*) OVER (PARTITION BY match_id, side ORDER BY goal_no) - goal_no AS margin
    FROM goals
    WHERE match_id NOT IN (SELECT match_id FROM goals WHERE NOT readable)
    WINDOW w AS (PARTITION BY match_id ORDER BY goal_no)
)
