SELECT match_id, player_id, role, make_timestamp(epoch_us(min(landed_at))) AS first_seen,
       known_as AS name
FROM (
    SELECT match_id, landed_at, unnest([player_id, assist_player_id]) AS player_id,
           unnest(['goal', 'assist']) AS role
    FROM version_goals WHERE extra IS DISTINCT FROM '(OG)'
)
LEFT JOIN players USING (player_id)
WHERE player_id IN (SELECT id FROM listed_keys WHERE kind = 'player')
GROUP BY ALL
