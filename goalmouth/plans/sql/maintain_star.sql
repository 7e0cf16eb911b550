WITH from_json AS (
    SELECT 1 AS step, id, doc FROM file_records WHERE folder = 'matches'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, record_no DESC) = 1
    UNION ALL
    SELECT 2, id, doc FROM fetched_matches SEMI JOIN listed_matches USING (batch_date, id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_date, response_id DESC) = 1
),
offered AS (
    SELECT step, id, (doc->>'date_unix')::BIGINT AS date_unix, doc->>'status' AS status,
           (doc->>'homeID')::BIGINT AS homeid,
           [(g->>'player_id')::BIGINT FOR g IN json_extract(doc, '$.team_a_goal_details[*]')
                                               || json_extract(doc, '$.team_b_goal_details[*]')]
               AS scorers
    FROM from_json
    UNION ALL
    SELECT 3, match_id, date_unix, status, homeid,
           [g.player_id FOR g IN list_concat(team_a_goal_details, team_b_goal_details)]
    FROM matches
),
members AS (
    SELECT kind, id, min(step) AS since FROM (
        SELECT 1 AS step, folder AS kind, id FROM file_records
        UNION ALL
        SELECT 2, endpoint || 's', id FROM payload_records
    ) GROUP BY ALL
),
-- A merged version replaces any other; otherwise the first to be stored stays.
held AS (
    SELECT *, strftime(make_timestamp(date_unix * 1000000), '%Y-%m') AS month
    FROM offered JOIN (VALUES (1, 'load'), (2, 'daily'), (3, 'merge')) s(upto, stage) ON step <= upto
    QUALIFY row_number() OVER (PARTITION BY stage, id ORDER BY step % 3) = 1
),
known AS (
    SELECT stage, g.id, count(*) AS goals
    FROM (SELECT stage, upto, id, unnest(scorers) AS scorer FROM held) g
    JOIN members p ON p.kind = 'players' AND p.id = scorer AND p.since <= upto
    GROUP BY ALL
)
SELECT h.stage, month, count(*) AS match_rows,
       count(*) FILTER (status = 'complete') AS complete_matches, count(t.id) AS known_hosts,
       coalesce(sum(len(scorers)), 0)::BIGINT AS goal_rows,
       coalesce(sum(k.goals), 0)::BIGINT AS known_goals, count(DISTINCT date_unix) AS time_rows
FROM held h
LEFT JOIN members t ON t.kind = 'teams' AND t.id = h.homeid AND t.since <= upto
LEFT JOIN known k ON k.stage = h.stage AND k.id = h.id
GROUP BY h.stage, month
