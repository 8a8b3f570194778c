-- R² of last gameweek's points as the forecast of this gameweek's, on the
-- test rows that have a last gameweek.
WITH td AS ($training_data),
s AS (
    SELECT CAST(total_points AS DOUBLE) AS y, total_points_rolling_previous_1 AS p
    FROM td
    WHERE "set" = 'test' AND total_points_rolling_previous_1 IS NOT NULL
),
sums AS (
    SELECT count(*) AS n_rows,
           sum((y - p) * (y - p)) AS ss_res,
           sum((y - (SELECT avg(y) FROM s)) * (y - (SELECT avg(y) FROM s))) AS ss_tot
    FROM s
)
SELECT CAST(n_rows AS BIGINT) AS n_rows,
       CAST(CASE WHEN n_rows = 0 THEN NULL
                 WHEN ss_tot = 0 THEN CASE WHEN ss_res = 0 THEN 1.0 ELSE 0.0 END
                 ELSE 1 - ss_res / ss_tot END AS DOUBLE) AS r2
FROM sums
