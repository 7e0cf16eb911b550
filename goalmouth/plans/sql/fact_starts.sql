WITH sides AS (
    SELECT id, doc, unnest(['home', 'away']) AS side,
           unnest([doc->'homeID', doc->'awayID']) AS team,
           unnest([doc->'$.lineups.team_a[*]', doc->'$.lineups.team_b[*]']) AS starters,
           unnest([doc->'$.team_a_goal_details[*]', doc->'$.team_b_goal_details[*]']) AS scored
    FROM (
        SELECT * FROM file_records WHERE folder = 'matches'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, record_no DESC) = 1
    )
),
started AS (
    SELECT *, (starter->>'player_id')::BIGINT AS player_id,
           [g FOR g IN scored IF (g->>'extra') IS DISTINCT FROM '(OG)'] AS credited
    FROM (SELECT *, unnest(starters) AS starter, generate_subscripts(starters, 1) AS place FROM sides)
    WHERE json_type(starter, '$.player_id') IN ('BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (PARTITION BY id, side, player_id ORDER BY place) = 1
)
SELECT id AS match_id, side, player_id, try_cast(team::VARCHAR AS BIGINT) AS team_id,
       (doc->>'competition_id')::BIGINT AS competition_id, (doc->>'date_unix')::BIGINT AS date_unix,
       CASE WHEN json_type(starter, '$.shirt_number') IN ('BIGINT', 'UBIGINT')
            THEN (starter->>'shirt_number')::BIGINT END AS shirt_number,
       len([g FOR g IN credited IF (g->>'player_id') = player_id::VARCHAR]) AS goals,
       len([g FOR g IN credited IF (g->>'assist_player_id') = player_id::VARCHAR]) AS assists
FROM started
WHERE player_id <> -1
