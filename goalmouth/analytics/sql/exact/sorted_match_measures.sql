SELECT competition_id, measure, list(value ORDER BY value)
FROM (
    SELECT competition_id, unnest(['attendance', 'xg', 'xg']) AS measure,
           unnest([attendance, team_a_xg, team_b_xg]) AS value
    FROM matches WHERE status = 'complete' AND competition_id IS NOT NULL
)
WHERE value > 0 OR (value = 0 AND measure = 'attendance')
GROUP BY GROUPING SETS ((competition_id, measure), (measure))
