-- Typed players: one row per id, ownership share parsed from its text.
SELECT DISTINCT
       id AS player_id, first_name, second_name, web_name AS player_name,
       element_type, team, team_code, now_cost,
       nullif(TRY_CAST(trim(selected_by_percent) AS DOUBLE), 'NaN'::DOUBLE) AS selected_by_percent,
       CAST(chance_of_playing_this_round AS DOUBLE) AS chance_of_playing_this_round,
       CAST(chance_of_playing_next_round AS DOUBLE) AS chance_of_playing_next_round,
       status, news, news_added
FROM players
