-- Every player with every fixture of their current team, home or away.
WITH p AS ($players_typed),
t AS ($teams_typed),
fx AS ($fixtures_typed),
roster AS (SELECT p.player_id, t.team_id FROM p JOIN t ON t.team_code = p.team_code)
SELECT r.player_id, r.team_id, fx.id AS fixture_id, fx.event AS gameweek, fx.kickoff_time,
       fx.team_h = r.team_id AS was_home,
       CASE WHEN fx.team_h = r.team_id THEN fx.team_a ELSE fx.team_h END AS opponent_team,
       fx.started
FROM roster r
JOIN fx ON r.team_id = fx.team_h OR r.team_id = fx.team_a
