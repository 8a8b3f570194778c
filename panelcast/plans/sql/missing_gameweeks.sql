-- Gameweeks strictly between a player's first and last one with no row.
WITH f AS ($fact_table),
span AS (SELECT player_id, min(gameweek) AS lo, max(gameweek) AS hi FROM f WHERE gameweek IS NOT NULL GROUP BY 1),
candidates AS (SELECT player_id, unnest(generate_series(lo + 1, hi - 1)) AS gameweek FROM span WHERE hi - lo > 1)
SELECT c.player_id, c.gameweek
FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.player_id = c.player_id AND f.gameweek = c.gameweek)
