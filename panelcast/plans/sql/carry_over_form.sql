-- Closing form of gameweeks 1-19 for the players of the later ones, linked by unique name hashes.
WITH f AS ($fact_table),
last_rows AS (SELECT * FROM f WHERE gameweek <= 19),
new_rows AS (SELECT * FROM f WHERE gameweek >= 20),
last_ids AS (
    SELECT player_names_hash AS h, min(player_id) AS last_player_id
    FROM last_rows GROUP BY 1 HAVING count(DISTINCT player_id) = 1 AND h IS NOT NULL
),
new_ids AS (
    SELECT player_names_hash AS h, min(player_id) AS player_id
    FROM new_rows GROUP BY 1 HAVING count(DISTINCT player_id) = 1 AND h IS NOT NULL
),
closing AS (
    SELECT * FROM last_rows QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY gameweek DESC) <= 5
),
c AS (SELECT player_id, $means FROM closing GROUP BY player_id),
weekly AS (
    SELECT effective_team_id, element_type, gameweek, avg(total_points) AS m
    FROM last_rows WHERE minutes > 15 GROUP BY ALL
),
team AS (SELECT effective_team_id, element_type, avg(m) AS team_points_last_season FROM weekly GROUP BY ALL),
p AS (SELECT DISTINCT player_id, effective_team_id, element_type FROM new_rows)
SELECT p.player_id, l.last_player_id, $carried, t.team_points_last_season
FROM p
LEFT JOIN new_ids n ON n.player_id = p.player_id
LEFT JOIN last_ids l ON l.h = n.h
LEFT JOIN c ON c.player_id = l.last_player_id
LEFT JOIN team t ON t.effective_team_id = p.effective_team_id AND t.element_type = p.element_type
