-- Current points blended with the mean of the current and next four rows.
WITH f AS ($fact_table),
r AS (
    SELECT player_id, gameweek, total_points,
           CASE WHEN count(total_points) OVER w = 5 THEN avg(total_points) OVER w END
               AS total_points_rolling_next_5
    FROM f
    WINDOW w AS (PARTITION BY player_id ORDER BY gameweek NULLS FIRST
                 ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
lw AS ($label_weights)
SELECT r.player_id, r.gameweek, r.total_points, r.total_points_rolling_next_5, lw.weight,
       r.total_points * lw.weight + r.total_points_rolling_next_5 * (1 - lw.weight) AS weighted_label
FROM r LEFT JOIN lw ON lw.gameweek = r.gameweek
