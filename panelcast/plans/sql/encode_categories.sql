-- Each train or test row's slot per categorical input; the categories are
-- the train rows' distinct values in ascending order, NULL last.
WITH td AS (SELECT * FROM ($training_data) WHERE "set" IN ('train', 'test')),
long AS (
    SELECT player_id, gameweek, "set", 'opponent_team' AS feature,
           CAST(opponent_team AS BIGINT) AS k, CAST(opponent_team AS VARCHAR) AS category FROM td
    UNION ALL
    SELECT player_id, gameweek, "set", 'was_home',
           CAST(was_home AS BIGINT), CAST(was_home AS VARCHAR) FROM td
    UNION ALL
    SELECT player_id, gameweek, "set", 'element_type',
           CAST(element_type AS BIGINT), CAST(element_type AS VARCHAR) FROM td
    UNION ALL
    SELECT player_id, gameweek, "set", 'team_id',
           CAST(team_id AS BIGINT), CAST(team_id AS VARCHAR) FROM td
),
cats AS (SELECT DISTINCT feature, k FROM long WHERE "set" = 'train'),
slots AS (
    SELECT feature, k,
           row_number() OVER (PARTITION BY feature ORDER BY k ASC NULLS LAST) - 1 AS slot,
           count(*) OVER (PARTITION BY feature) AS num_categories
    FROM cats
)
SELECT l.player_id, l.gameweek, l.feature, l.category,
       CAST(s.slot AS BIGINT) AS slot, CAST(s.num_categories AS BIGINT) AS num_categories
FROM long l
JOIN slots s ON s.feature = l.feature AND s.k IS NOT DISTINCT FROM l.k
