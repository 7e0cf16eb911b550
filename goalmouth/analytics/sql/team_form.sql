SELECT team_id, match_id, result, coalesce(string_agg(result, '') OVER w, '') AS form,
       coalesce(sum(earned) OVER w, 0)::BIGINT AS form_points,
       coalesce(sum(scored) OVER w, 0)::BIGINT AS form_goals_for,
       coalesce(sum(conceded) OVER w, 0)::BIGINT AS form_goals_against,
       (date_unix - max(date_unix) OVER w) // 86400 AS rest_days
FROM (SELECT *, CASE earned WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END AS result FROM results)
WHERE date_unix IS NOT NULL
WINDOW w AS (PARTITION BY team_id ORDER BY date_unix,
    match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
