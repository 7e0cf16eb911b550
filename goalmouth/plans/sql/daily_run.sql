WITH wanted AS (SELECT DISTINCT batch_date, id FROM listed_matches),
staged AS (
    SELECT batch_date, id, (doc->>'date_unix')::BIGINT AS date_unix,
           coalesce(json_array_length(doc, '$.team_a_goal_details'), 0)
           + coalesce(json_array_length(doc, '$.team_b_goal_details'), 0) AS goals
    FROM fetched_matches JOIN wanted USING (batch_date, id)
    QUALIFY row_number() OVER (PARTITION BY batch_date, id ORDER BY response_id DESC) = 1
),
kept AS (SELECT * FROM staged QUALIFY batch_date = min(batch_date) OVER (PARTITION BY id)),
kickoffs AS (
    SELECT min(batch_date) AS batch_date FROM kept WHERE date_unix IS NOT NULL GROUP BY date_unix
)
SELECT d.batch_date,
       (SELECT count(*) FROM wanted WHERE batch_date = d.batch_date) AS listed,
       (SELECT count(*) FROM staged WHERE batch_date = d.batch_date) AS fetched,
       (SELECT count(*) FROM kept WHERE batch_date = d.batch_date) AS matches_added,
       (SELECT coalesce(sum(goals), 0)::BIGINT FROM kept WHERE batch_date = d.batch_date)
           AS goals_added,
       (SELECT count(*) FROM kickoffs WHERE batch_date = d.batch_date) AS kickoffs_added,
       EXISTS (SELECT 1 FROM kept WHERE batch_date <= d.batch_date AND goals > 0) AS passed
FROM (SELECT DISTINCT batch_date FROM api_responses WHERE endpoint = 'todays-matches') d
