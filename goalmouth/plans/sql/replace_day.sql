SELECT batch_date, match_id, run_no, record_id, status, totalgoalcount
FROM versions
JOIN (SELECT batch_date, max(run_no) AS run_no
    FROM match_docs GROUP BY ALL) USING (batch_date, run_no)
QUALIFY record_id = max(record_id) OVER (PARTITION BY batch_date, match_id)
