SELECT match_id, record_id, lag(record_id) OVER w AS previous_record_id, batch_date,
       status IS DISTINCT FROM lag(status) OVER w AS status_changed,
       date_unix IS DISTINCT FROM lag(date_unix) OVER w AS kickoff_changed,
       homegoalcount IS DISTINCT FROM lag(homegoalcount) OVER w
           OR awaygoalcount IS DISTINCT FROM lag(awaygoalcount) OVER w AS score_changed,
       listing IS DISTINCT FROM lag(listing) OVER w AS goals_changed
FROM versions
LEFT JOIN (
    SELECT record_id,
           string_agg(json_array(side, player_id, assist_player_id, "time", extra) ORDER BY side,
               side_no) AS listing
    FROM version_goals GROUP BY ALL
) USING (record_id)
WINDOW w AS (PARTITION BY match_id ORDER BY record_id)
QUALIFY previous_record_id IS NOT NULL
    AND (status_changed OR kickoff_changed OR score_changed OR goals_changed)
