-- Versions of each match's figures over all fetches of known players.
WITH fetches AS (
    SELECT * FROM player_summaries WHERE element IN (SELECT id FROM players)
    QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1
),
entries AS (
    SELECT element, fetch_id, fetched_at, unnest(history) AS e, unnest(generate_series(0, len(history) - 1)) AS pos
    FROM fetches
),
seen AS (
    SELECT element, fetch_id, fetched_at, e.fixture AS fixture,
           {'a': e.total_points, 'b': e.minutes, 'c': e.bonus, 'd': e.bps} AS figures
    FROM entries
    WHERE e.fixture IS NOT NULL AND e.team_h_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id, e.fixture ORDER BY pos) = 1
),
changed AS (
    SELECT * FROM seen
    WINDOW w AS (PARTITION BY element, fixture ORDER BY fetched_at, fetch_id)
    QUALIFY row_number() OVER w = 1 OR lag(figures) OVER w IS DISTINCT FROM figures
)
SELECT element AS player_id, fixture, row_number() OVER w AS version,
       figures.a AS total_points, figures.b AS minutes, figures.c AS bonus, figures.d AS bps,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changed
WINDOW w AS (PARTITION BY element, fixture ORDER BY fetched_at, fetch_id)
