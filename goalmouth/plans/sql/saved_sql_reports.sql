SELECT 'no_late_goal' AS report, match_id, 1::BIGINT AS result_rows
FROM goals GROUP BY match_id HAVING count(*) FILTER (minute > 45) = 0
UNION ALL
SELECT 'both_scored', match_id, count(*) FROM goals GROUP BY match_id HAVING count(DISTINCT side) = 2
UNION ALL
SELECT 'sundays', match_id, 1 FROM matches WHERE status = 'complete' AND dayname(ko_ts) = 'Sunday'
