-- Finished matches that the latest fetch lacks, has no score for or reports differently.
WITH pf AS ($player_fixtures),
fx AS ($fixtures_typed),
latest AS (
    SELECT element, fetched_at, history FROM player_summaries
    QUALIFY row_number() OVER (PARTITION BY element ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
entries AS (
    SELECT element, unnest(history) AS e, unnest(generate_series(0, len(history) - 1)) AS pos FROM latest
),
arrived AS (
    SELECT element, min(CAST(e.kickoff_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS since FROM entries GROUP BY element
),
reported AS (SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY element, e.fixture ORDER BY pos) = 1),
checked AS (
    SELECT pf.player_id, pf.fixture_id, pf.gameweek, pf.kickoff_time,
           CASE WHEN r.element IS NULL THEN 'missing'
                WHEN r.e.team_h_score IS NULL THEN 'unscored'
                WHEN r.e.team_h_score IS DISTINCT FROM fx.team_h_score
                  OR r.e.team_a_score IS DISTINCT FROM fx.team_a_score THEN 'score_differs' END AS problem,
           l.fetched_at
    FROM pf
    JOIN fx ON fx.id = pf.fixture_id AND fx.finished
    JOIN latest l ON l.element = pf.player_id
    JOIN arrived a ON a.element = pf.player_id AND pf.kickoff_time >= a.since
    LEFT JOIN reported r ON r.element = pf.player_id AND r.e.fixture = pf.fixture_id
)
SELECT * FROM checked WHERE problem IS NOT NULL
