-- Weight of the current points in the blended label, per gameweek 1..G.
WITH f AS ($fact_table),
g AS (SELECT unnest(generate_series(1, (SELECT max(gameweek) FROM f))) AS gameweek)
SELECT gameweek,
       CASE WHEN gameweek BETWEEN 1 AND 4 THEN 0.5 + (gameweek - 1) * (0.5 / 3)
            WHEN gameweek BETWEEN 5 AND 9 THEN 0.25 + (gameweek - 5) * 0.1875
            WHEN gameweek BETWEEN 22 AND 26 THEN 0.25 + (gameweek - 22) * 0.1875
            WHEN gameweek BETWEEN 10 AND 38 THEN 0.25 END::DOUBLE AS weight
FROM g
