WITH sightings AS (
    SELECT id AS player_id, club_team_id, last_match_timestamp AS seen FROM player_seasons
    WHERE id IS NOT NULL AND club_team_id <> -1 AND last_match_timestamp > 0
    QUALIFY row_number() OVER (
        PARTITION BY id, last_match_timestamp ORDER BY competition_id DESC NULLS LAST,
        record_id DESC
    ) = 1
),
spells AS (
    SELECT player_id, club_team_id, min(seen) AS first_seen, max(seen) AS last_seen
    FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY seen)
                  - row_number() OVER (PARTITION BY player_id, club_team_id ORDER BY seen) AS island
        FROM sightings
    )
    GROUP BY player_id, club_team_id, island
)
SELECT player_id, (row_number() OVER w)::INT AS spell_no, club_team_id, first_seen, last_seen,
       lead(club_team_id) OVER w AS next_club_id, lead(first_seen) OVER w AS valid_to
FROM spells
WINDOW w AS (PARTITION BY player_id ORDER BY first_seen)
