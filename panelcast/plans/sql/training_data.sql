-- Training rows: player form and team form of gameweek - 1 joined by key,
-- the label, and the time split.
WITH f AS ($fact_table),
ps AS ($player_rolling),
tf AS ($team_element_form),
mx AS (SELECT max(gameweek) AS g FROM f)
SELECT f.opponent_team, f.was_home, f.element_type, f.team_id, f.player_id, f.gameweek,
       $previous_columns,
       f.total_points,
       ta.expanding_mean_points AS total_points_against_team_element,
       tb.expanding_mean_points AS total_points_by_team_element,
       CASE WHEN f.gameweek IS NULL THEN NULL
            WHEN f.gameweek <= $window THEN 'cold_start'
            WHEN CAST(f.gameweek AS DOUBLE) <= 0.8::DOUBLE * (SELECT g FROM mx) THEN 'train'
            ELSE 'test' END AS "set"
FROM f
LEFT JOIN ps ON ps.player_id = f.player_id AND ps.gameweek = f.gameweek - 1
LEFT JOIN tf ta ON ta.side = 'against' AND ta.team = f.opponent_team
               AND ta.element_type = f.element_type AND ta.gameweek = f.gameweek - 1
LEFT JOIN tf tb ON tb.side = 'by' AND tb.team = f.team_id
               AND tb.element_type = f.element_type AND tb.gameweek = f.gameweek - 1
