SELECT previous AS from_team_id, club_team_id AS to_team_id, count(*) AS moves,
       count(DISTINCT id) AS players, max(last_match_timestamp) AS last_arrival
FROM (
    SELECT *, lag(club_team_id) OVER (PARTITION BY id ORDER BY last_match_timestamp) AS previous
    FROM (
        SELECT * FROM player_seasons
        WHERE id IS NOT NULL AND club_team_id <> -1 AND last_match_timestamp > 0
        QUALIFY row_number() OVER (
            PARTITION BY id, last_match_timestamp ORDER BY competition_id DESC NULLS LAST,
            record_id DESC
        ) = 1
    )
)
WHERE previous <> club_team_id
GROUP BY ALL
