SELECT (doc->>'competition_id')::BIGINT AS competition_id, e.id AS match_id,
       (doc->>'home_name') || ' vs ' || (doc->>'away_name') AS fixture,
       if(m.match_id IS NULL, 'missing', 'differs') AS gap
FROM (
    SELECT id, doc FROM payload_records WHERE endpoint = 'league-matches' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, record_no DESC) = 1
) e
LEFT JOIN matches m ON m.match_id = e.id
WHERE m.match_id IS NULL
   OR m.status IS DISTINCT FROM (doc->>'status')
   OR m.date_unix IS DISTINCT FROM (doc->>'date_unix')::BIGINT
   OR m.homegoalcount IS DISTINCT FROM (doc->>'homeGoalCount')::BIGINT
   OR m.awaygoalcount IS DISTINCT FROM (doc->>'awayGoalCount')::BIGINT
