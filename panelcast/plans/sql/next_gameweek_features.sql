-- Feature rows for the next gameweek's player fixtures: player form and
-- team form of the gameweek before.
WITH g AS ($next_gameweek),
pf AS ($player_fixtures),
p AS ($players_typed),
ps AS ($player_rolling),
tf AS ($team_element_form)
SELECT pf.player_id, pf.fixture_id, pf.gameweek, pf.opponent_team, pf.was_home, p.element_type, pf.team_id,
       $previous_columns,
       ta.expanding_mean_points AS total_points_against_team_element,
       tb.expanding_mean_points AS total_points_by_team_element
FROM pf
JOIN p ON p.player_id = pf.player_id
LEFT JOIN ps ON ps.player_id = pf.player_id AND ps.gameweek = pf.gameweek - 1
LEFT JOIN tf ta ON ta.side = 'against' AND ta.team = pf.opponent_team
               AND ta.element_type = p.element_type AND ta.gameweek = pf.gameweek - 1
LEFT JOIN tf tb ON tb.side = 'by' AND tb.team = pf.team_id
               AND tb.element_type = p.element_type AND tb.gameweek = pf.gameweek - 1
WHERE pf.gameweek = (SELECT next_gameweek FROM g)
