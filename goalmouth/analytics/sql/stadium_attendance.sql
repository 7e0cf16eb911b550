SELECT stadium_name, nullif(stadium_location, '') AS stadium_location, count(*) AS matches,
       count(crowd) AS counted, median(crowd::DOUBLE) AS median_attendance,
       max(crowd) AS record_attendance,
       first(match_id ORDER BY crowd DESC, match_id) FILTER (crowd IS NOT NULL) AS record_match_id
FROM (SELECT *, CASE WHEN attendance >= 0 THEN attendance END AS crowd FROM matches)
WHERE status = 'complete' AND stadium_name <> ''
GROUP BY 1, 2
