SELECT kind, id, response_id, coalesce(len(items), 0)::INT AS records,
       items[1]->>(CASE kind WHEN 'team' THEN 'name' ELSE 'known_as' END) AS name
FROM listed_keys
LEFT JOIN (SELECT * FROM payloads WHERE len(items) > 0)
    ON endpoint = kind AND request_key = id::VARCHAR
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY response_id DESC) = 1
