WITH marked AS (
    SELECT *, count(*) FILTER (NOT holds)
        OVER (PARTITION BY team_id, kind ORDER BY date_unix, match_id) AS breaks
    FROM (
        SELECT team_id, date_unix, match_id, unnest(['wins', 'unbeaten', 'scoring']) AS kind,
               unnest([earned = 3, earned > 0, scored > 0]) AS holds
        FROM results WHERE date_unix IS NOT NULL
    )
)
SELECT team_id, max(run) FILTER (kind = 'wins') AS longest_wins,
       max(run) FILTER (kind = 'unbeaten') AS longest_unbeaten,
       max(run) FILTER (kind = 'scoring') AS longest_scoring,
       arg_max(run, breaks) FILTER (kind = 'unbeaten') AS current_unbeaten
FROM (SELECT team_id, kind, breaks, count(*) FILTER (holds) AS run FROM marked GROUP BY ALL)
GROUP BY team_id
