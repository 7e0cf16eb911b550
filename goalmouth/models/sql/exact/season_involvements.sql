SELECT player_id, competition_id, minutes, goals + assists AS actual,
       season = '2021/2022' AS held_out
FROM seasons WHERE season <= '2021/2022'
