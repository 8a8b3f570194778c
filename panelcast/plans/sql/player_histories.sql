-- Clean match history: latest fetch per known player, played entries only,
-- first entry in list order per (player, round).
WITH ranked AS (
    SELECT element, history,
           row_number() OVER (PARTITION BY element ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM player_summaries
    WHERE element IN (SELECT id FROM players)
),
entries AS (
    SELECT element AS player_id,
           unnest(history) AS e,
           unnest(generate_series(0, len(history) - 1)) AS source_pos
    FROM ranked
    WHERE rn = 1
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY player_id, e.round ORDER BY source_pos) AS k
    FROM entries
    WHERE e.team_h_score IS NOT NULL
)
SELECT player_id,
       e.fixture AS fixture,
       e.opponent_team AS opponent_team,
       e.total_points AS total_points,
       e.was_home AS was_home,
       CAST(e.kickoff_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS kickoff_time,
       e.team_h_score AS team_h_score,
       e.team_a_score AS team_a_score,
       e.round AS gameweek,
       e.minutes AS minutes,
       e.goals_scored AS goals_scored,
       e.assists AS assists,
       e.clean_sheets AS clean_sheets,
       e.goals_conceded AS goals_conceded,
       e.own_goals AS own_goals,
       e.penalties_saved AS penalties_saved,
       e.penalties_missed AS penalties_missed,
       e.yellow_cards AS yellow_cards,
       e.red_cards AS red_cards,
       e.saves AS saves,
       e.bonus AS bonus,
       e.bps AS bps,
       nullif(TRY_CAST(trim(e.influence) AS DOUBLE), 'NaN'::DOUBLE) AS influence,
       nullif(TRY_CAST(trim(e.creativity) AS DOUBLE), 'NaN'::DOUBLE) AS creativity,
       nullif(TRY_CAST(trim(e.threat) AS DOUBLE), 'NaN'::DOUBLE) AS threat,
       nullif(TRY_CAST(trim(e.ict_index) AS DOUBLE), 'NaN'::DOUBLE) AS ict_index,
       nullif(TRY_CAST(trim(e.expected_goals) AS DOUBLE), 'NaN'::DOUBLE) AS expected_goals,
       nullif(TRY_CAST(trim(e.expected_assists) AS DOUBLE), 'NaN'::DOUBLE) AS expected_assists,
       nullif(TRY_CAST(trim(e.expected_goal_involvements) AS DOUBLE), 'NaN'::DOUBLE) AS expected_goal_involvements,
       nullif(TRY_CAST(trim(e.expected_goals_conceded) AS DOUBLE), 'NaN'::DOUBLE) AS expected_goals_conceded,
       e.value AS value,
       e.transfers_balance AS transfers_balance,
       e.selected AS selected,
       e.transfers_in AS transfers_in,
       e.transfers_out AS transfers_out
FROM kept
WHERE k = 1
