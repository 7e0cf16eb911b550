SELECT batch_date, endpoint, request_key, pages, len(got) AS received,
       list_min(list_filter(range(1, len(got) + 2), lambda page: NOT list_contains(got, page)))
           AS first_missing_page
FROM (
    SELECT batch_date, endpoint, request_key, max((envelope->>'$.pager.max_page')::INT) AS pages,
           list_distinct(list(CASE WHEN (envelope->'success')::VARCHAR = 'true' THEN page END))
               AS got
    FROM payloads
    WHERE endpoint IN ('todays-matches', 'league-list', 'league-matches', 'league-players')
    GROUP BY ALL
)
WHERE first_missing_page <= coalesce(pages, 1)
