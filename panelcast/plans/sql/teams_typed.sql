-- Typed teams with the project's column names.
SELECT DISTINCT id AS team_id, code AS team_code, name AS team_name,
       short_name AS team_name_short, strength
FROM teams
