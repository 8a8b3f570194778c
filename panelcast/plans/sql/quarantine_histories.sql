-- Rejected entries of each element's latest fetch, with the first reason
-- that applies; exact copies of a fetch count once.
WITH ranked AS (
    SELECT element, history,
           row_number() OVER (PARTITION BY element ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM player_summaries
),
entries AS (
    SELECT element AS player_id,
           unnest(history) AS e,
           unnest(generate_series(0, len(history) - 1)) AS source_pos
    FROM ranked
    WHERE rn = 1
),
flagged AS (
    SELECT player_id,
           CAST(source_pos AS BIGINT) AS source_pos,
           e.fixture AS fixture,
           e.round AS gameweek,
           CASE
               WHEN player_id NOT IN (SELECT id FROM players) THEN 'unknown_player'
               WHEN e.team_h_score IS NULL THEN 'unplayed'
               WHEN source_pos > min(CASE WHEN e.team_h_score IS NOT NULL THEN source_pos END)
                                 OVER (PARTITION BY player_id, e.round) THEN 'duplicate_gameweek'
           END AS reason
    FROM entries
)
SELECT player_id, source_pos, fixture, gameweek, reason
FROM flagged
WHERE reason IS NOT NULL
