-- Mean points per side, team, position and gameweek, and its expanding mean.
WITH f AS ($fact_table),
fanned AS (
    SELECT 'by' AS side, team_id AS team, element_type, gameweek, total_points FROM f WHERE minutes > 15
    UNION ALL
    SELECT 'against', opponent_team, element_type, gameweek, total_points FROM f WHERE minutes > 15
),
means AS (
    SELECT side, team, element_type, gameweek, avg(total_points) AS mean_points
    FROM fanned
    WHERE team IS NOT NULL AND element_type IS NOT NULL AND gameweek IS NOT NULL
    GROUP BY ALL
)
SELECT side, team, element_type, gameweek, mean_points,
       avg(mean_points) OVER (PARTITION BY side, team, element_type ORDER BY gameweek
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS expanding_mean_points
FROM means
