-- Points of every fact row next to the player's form at gameweek - 1.
WITH f AS ($fact_table),
ps AS ($player_rolling)
SELECT f.player_id, f.player_name, f.gameweek,
       $previous_columns,
       f.total_points
FROM f
LEFT JOIN ps ON ps.player_id = f.player_id AND ps.gameweek = f.gameweek - 1
