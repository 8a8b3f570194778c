-- Typed fixtures: kick-off text parsed to a UTC timestamp.
SELECT DISTINCT id, code, event,
       CAST(kickoff_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS kickoff_time,
       started, finished, provisional_start_time, minutes, team_h, team_a,
       team_h_score, team_a_score, team_h_difficulty, team_a_difficulty, pulse_id
FROM fixtures
