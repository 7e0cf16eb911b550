WITH
-- Every downloaded version of a match, once, and the goals of each version.
versions AS (
    SELECT id AS match_id, *, make_timestamp(date_unix * 1000000) AS ko_ts,
           coalesce(len(team_a_goal_details), 0) AS home_listed,
           coalesce(len(team_b_goal_details), 0) AS away_listed
    FROM match_docs
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id) = 1
),
version_goals AS (
    SELECT *,
           CASE WHEN readable THEN split_part("time", '+', 1)::INT END AS minute,
           CASE WHEN readable THEN coalesce(try_cast(split_part("time", '+', 2) AS INT), 0) END
               AS added
    FROM (
        SELECT * EXCLUDE (goal, team_a_goal_details, team_b_goal_details),
               goal.player_id, goal.assist_player_id, goal."time", goal.extra,
               coalesce(regexp_full_match(goal."time", '[0-9]{1,3}(\+[0-9]{1,3})?'), false)
                   AS readable
        FROM (
            SELECT *, 'home' AS side, homeid AS team_id, unnest(team_a_goal_details) AS goal,
                   generate_subscripts(team_a_goal_details, 1)::INT AS side_no
            FROM versions
            UNION ALL
            SELECT *, 'away', awayid, unnest(team_b_goal_details),
                   generate_subscripts(team_b_goal_details, 1)::INT
            FROM versions
        )
    )
),
-- The newest version of each match, and the version that its first batch delivered.
matches AS (
    SELECT * FROM versions QUALIFY record_id = max(record_id) OVER (PARTITION BY match_id)
),
first_matches AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY batch_date, record_id DESC) = 1
),
goals AS (
    SELECT *, row_number() OVER (
               PARTITION BY match_id ORDER BY minute NULLS LAST, added, side = 'away', side_no
           )::INT AS goal_no
    FROM version_goals
    WHERE record_id IN (SELECT record_id FROM matches)
),
teams AS (
    SELECT id AS team_id, * FROM team_docs WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id DESC) = 1
),
players AS (
    SELECT id AS player_id, * EXCLUDE (id, competition_id, record_id)
    FROM player_seasons
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY last_match_timestamp DESC NULLS LAST, competition_id DESC NULLS LAST,
                 record_id DESC
    ) = 1
),
-- Played matches, and the same from the side of either team.
played AS (
    SELECT * FROM matches
    WHERE status = 'complete' AND homeid <> awayid AND homegoalcount >= 0 AND awaygoalcount >= 0
),
results AS (
    SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END AS earned
    FROM (
        SELECT match_id, competition_id, date_unix, ko_ts, 'home' AS side, homeid AS team_id,
               awayid AS opponent_id, homegoalcount AS scored, awaygoalcount AS conceded,
               team_a_xg AS own_xg, team_b_xg AS other_xg
        FROM played
        UNION ALL
        SELECT match_id, competition_id, date_unix, ko_ts, 'away', awayid, homeid, awaygoalcount,
               homegoalcount, team_b_xg, team_a_xg
        FROM played
    )
),
-- The players named in goals, and each season with minutes together with its credits.
credits AS (
    SELECT * FROM (
        SELECT match_id, competition_id, date_unix, extra, player_id, 'goal' AS role FROM goals
        UNION ALL
        SELECT match_id, competition_id, date_unix, extra, assist_player_id, 'assist' FROM goals
    )
    WHERE player_id <> -1
),
seasons AS (
    SELECT s.id AS player_id, s.competition_id, s.club_team_id, s.season,
           s.minutes_played_overall AS minutes,
           count(*) FILTER (role = 'goal') AS goals, count(*) FILTER (role = 'assist') AS assists
    FROM (
        SELECT * FROM player_seasons WHERE id IS NOT NULL AND competition_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, competition_id ORDER BY record_id DESC) = 1
    ) s
    LEFT JOIN (SELECT * FROM credits WHERE extra IS DISTINCT FROM '(OG)') c
        ON c.player_id = s.id AND c.competition_id = s.competition_id
    WHERE s.minutes_played_overall > 0
    GROUP BY ALL
),
-- The values at the root of each loadable file or in its root array, and those that have an id.
file_values AS (
    SELECT file_id, batch_date, folder, unnest(items) AS doc,
           generate_subscripts(items, 1) AS record_no
    FROM (
        SELECT file_id, batch_date, split_part(path, '/', 1) AS folder,
               CASE WHEN json_valid(content) THEN content::JSON END AS root,
               CASE WHEN json_type(root) = 'ARRAY' THEN json_extract(root, '$[*]') ELSE [root] END
                   AS items
        FROM landed_files
        WHERE regexp_full_match(path, '(matches|teams|players)/[^/]*\.json')
    )
),
file_records AS (
    SELECT *, try_cast(doc->>'id' AS BIGINT) AS id FROM file_values
    WHERE json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
),
-- Responses with their payloads, and the records in those.
payloads AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS envelope,
           json_extract(envelope, '$.data') AS data, json_type(envelope, '$.data') AS shape,
           CASE shape WHEN 'ARRAY' THEN json_extract(data, '$[*]')
               WHEN 'OBJECT' THEN [data] END AS items
    FROM api_responses
),
payload_records AS (
    SELECT *, CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(doc->>'id' AS BIGINT) END AS id
    FROM (
        SELECT response_id, batch_date, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
               endpoint, request_key, page, shape, unnest(items) AS doc,
               generate_subscripts(items, 1) AS record_no
        FROM payloads
    )
),
listed_matches AS (
    SELECT * FROM payload_records
    WHERE endpoint = 'todays-matches' AND shape = 'ARRAY' AND id IS NOT NULL
),
fetched_matches AS (
    SELECT * FROM payload_records WHERE endpoint = 'match' AND shape = 'OBJECT' AND id IS NOT NULL
),
listed_keys AS (
    SELECT DISTINCT kind, try_cast(line AS BIGINT) AS id FROM key_lines
    WHERE kind IN ('team', 'player') AND line_no > 1 AND regexp_full_match(line, ' *[0-9]{1,18} *')
)
