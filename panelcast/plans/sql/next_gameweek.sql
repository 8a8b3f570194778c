-- Smallest event among fixtures not yet started.
SELECT min(event) AS next_gameweek
FROM fixtures
WHERE started = false AND event IS NOT NULL
