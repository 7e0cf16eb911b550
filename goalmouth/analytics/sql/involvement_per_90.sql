SELECT player_id, competition_id, club_team_id, minutes, goals, assists,
       90 * (goals + assists) / minutes AS per_90
FROM seasons
