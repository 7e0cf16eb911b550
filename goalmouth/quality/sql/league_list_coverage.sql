SELECT s.*, count(match_id) AS matches, max(date_unix) AS last_kickoff
FROM (
    SELECT (entry->>'id')::BIGINT AS competition_id, doc->>'league_name' AS league_name,
           doc->>'country' AS country, (entry->>'year')::BIGINT AS year
    FROM (
        SELECT *, unnest(json_extract(doc, '$.season[*]')) AS entry,
               generate_subscripts(json_extract(doc, '$.season[*]'), 1) AS entry_no
        FROM payload_records WHERE endpoint = 'league-list'
    )
    WHERE competition_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY competition_id ORDER BY response_id DESC, record_no DESC, entry_no DESC
    ) = 1
) s
LEFT JOIN matches m ON m.competition_id = s.competition_id
GROUP BY ALL
