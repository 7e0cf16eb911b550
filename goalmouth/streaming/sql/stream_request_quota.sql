SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, count(*) AS requests,
       count(*) FILTER (endpoint = 'match') AS match_requests,
       count(*) FILTER (json_extract(envelope, '$.success')::VARCHAR IS DISTINCT FROM 'true')
           AS failed,
       count(*) > 180 AS over_quota
FROM payloads
GROUP BY ALL
