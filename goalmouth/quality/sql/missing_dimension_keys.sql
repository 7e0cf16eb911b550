SELECT kind, id, count(*) AS mentions, max(date_unix) AS last_kickoff
FROM (
    SELECT 'team' AS kind, unnest([homeid, awayid]) AS id, date_unix FROM matches
    UNION ALL
    SELECT 'player', unnest([player_id, assist_player_id]), date_unix FROM goals
)
ANTI JOIN (
    SELECT 'team' AS kind, id FROM team_docs UNION ALL SELECT 'player', id FROM player_seasons
) USING (kind, id)
WHERE id <> -1
GROUP BY ALL
