-- Players joined with their clean history and their current team.
WITH ph AS ($player_histories),
p AS ($players_typed),
t AS ($teams_typed),
hsh AS ($player_name_hash)
SELECT p.chance_of_playing_next_round, p.chance_of_playing_this_round, p.element_type,
       p.first_name, p.second_name, p.player_id, p.now_cost, p.selected_by_percent,
       p.team_code, p.player_name,
       ph.opponent_team, ph.total_points, ph.was_home, ph.kickoff_time, ph.team_h_score,
       ph.team_a_score, ph.gameweek, ph.minutes, ph.goals_scored, ph.assists, ph.clean_sheets,
       ph.goals_conceded, ph.own_goals, ph.penalties_saved, ph.penalties_missed,
       ph.yellow_cards, ph.red_cards, ph.saves, ph.bonus, ph.bps, ph.influence,
       ph.creativity, ph.threat, ph.ict_index, ph.expected_goals, ph.expected_assists,
       ph.expected_goal_involvements, ph.expected_goals_conceded, ph.value,
       ph.transfers_balance, ph.selected, ph.transfers_in, ph.transfers_out,
       t.team_id, t.team_name, t.team_name_short,
       hsh.player_names_hash,
       CASE p.team_code WHEN 91 THEN 90 WHEN 54 THEN 102 WHEN 17 THEN 49 ELSE p.team_code END
           AS effective_team_id
FROM p
JOIN ph ON ph.player_id = p.player_id
JOIN t ON t.team_code = p.team_code
JOIN hsh ON hsh.player_id = p.player_id
