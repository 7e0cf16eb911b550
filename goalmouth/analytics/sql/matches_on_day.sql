SELECT match_id, strftime(ko_ts, '%Y-%m-%d') AS match_day, date_unix, competition_id, homeid,
       awayid, status
FROM matches
WHERE ko_ts::DATE = DATE '2022-02-06'
