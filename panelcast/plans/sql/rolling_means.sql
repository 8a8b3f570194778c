-- Row-count rolling means of statistics per player; NULL unless the frame
-- holds n non-NULL values.
WITH f AS ($fact_table)
SELECT player_id, gameweek, $means
FROM f
WINDOW w AS (PARTITION BY player_id ORDER BY gameweek NULLS FIRST ROWS BETWEEN $frame)
