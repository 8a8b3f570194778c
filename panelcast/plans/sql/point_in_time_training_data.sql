-- Training rows with features from the fact table as known when their gameweek began.
WITH f AS ($fact_table),
people AS (
    SELECT p.player_id, p.element_type, t.team_id
    FROM ($players_typed) p JOIN ($teams_typed) t ON t.team_code = p.team_code
),
starts AS (
    SELECT event AS g, min(kickoff_time) AS start FROM ($fixtures_typed) WHERE event IS NOT NULL GROUP BY event
),
fetches AS (
    SELECT g, element, history,
           row_number() OVER (PARTITION BY g, element ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM player_summaries JOIN starts ON landed_at < start
),
entries AS (
    SELECT g, element AS player_id, unnest(history) AS e, unnest(generate_series(0, len(history) - 1)) AS pos
    FROM fetches WHERE rn = 1
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY g, player_id, e.round ORDER BY pos) AS k
    FROM entries WHERE e.team_h_score IS NOT NULL
),
known AS (
    SELECT g, people.*, e.round AS gameweek, e.opponent_team AS opponent_team, e.minutes AS minutes, e
    FROM kept JOIN people USING (player_id) WHERE k = 1
),
sides AS (
    SELECT g, 'by' AS side, team_id AS team, element_type, gameweek, e.total_points AS points FROM known WHERE minutes > 15
    UNION ALL
    SELECT g, 'against', opponent_team, element_type, gameweek, e.total_points FROM known WHERE minutes > 15
),
means AS (
    SELECT g, side, team, element_type, gameweek, avg(points) AS points
    FROM sides WHERE team IS NOT NULL AND element_type IS NOT NULL AND gameweek IS NOT NULL GROUP BY ALL
),
form AS (
    SELECT g, side, team, element_type, gameweek,
           avg(points) OVER (PARTITION BY g, side, team, element_type ORDER BY gameweek) AS points
    FROM means
)
SELECT f.opponent_team, f.was_home, f.element_type, f.team_id, f.player_id, f.gameweek,
       CAST(k.e.total_points AS DOUBLE) AS total_points_rolling_previous_1,
       CAST(k.e.bps AS DOUBLE) AS bps_rolling_previous_1,
       nullif(TRY_CAST(trim(k.e.influence) AS DOUBLE), 'NaN'::DOUBLE) AS influence_rolling_previous_1,
       nullif(TRY_CAST(trim(k.e.creativity) AS DOUBLE), 'NaN'::DOUBLE) AS creativity_rolling_previous_1,
       nullif(TRY_CAST(trim(k.e.threat) AS DOUBLE), 'NaN'::DOUBLE) AS threat_rolling_previous_1,
       nullif(TRY_CAST(trim(k.e.expected_goal_involvements) AS DOUBLE), 'NaN'::DOUBLE)
           AS expected_goal_involvements_rolling_previous_1,
       nullif(TRY_CAST(trim(k.e.expected_goals_conceded) AS DOUBLE), 'NaN'::DOUBLE)
           AS expected_goals_conceded_rolling_previous_1,
       CAST(k.e.value AS DOUBLE) AS value_rolling_previous_1,
       CAST(k.e.transfers_balance AS DOUBLE) AS transfers_balance_rolling_previous_1,
       f.total_points,
       a.points AS total_points_against_team_element,
       b.points AS total_points_by_team_element,
       CASE WHEN f.gameweek IS NULL THEN NULL
            WHEN f.gameweek <= 1 THEN 'cold_start'
            WHEN CAST(f.gameweek AS DOUBLE) <= 0.8::DOUBLE * (SELECT max(gameweek) FROM f) THEN 'train'
            ELSE 'test' END AS "set"
FROM f
LEFT JOIN known k ON k.player_id = f.player_id AND k.g = f.gameweek AND k.gameweek = f.gameweek - 1
LEFT JOIN form a ON a.g = f.gameweek AND a.gameweek = f.gameweek - 1 AND a.side = 'against'
                AND a.team = f.opponent_team AND a.element_type = f.element_type
LEFT JOIN form b ON b.g = f.gameweek AND b.gameweek = f.gameweek - 1 AND b.side = 'by'
                AND b.team = f.team_id AND b.element_type = f.element_type
