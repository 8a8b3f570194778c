-- SHA-256 of first_name || second_name as an integer, modulo 10^8, reduced over
-- eight 32-bit chunks of the hex digest.
WITH p AS ($players_typed),
h AS (SELECT player_id, sha256(first_name || second_name) AS d FROM p)
SELECT player_id,
       CASE WHEN d IS NULL THEN NULL ELSE (
           ('0x' || substr(d, 1, 8))::BIGINT * 10249216 +
           ('0x' || substr(d, 9, 8))::BIGINT * 34512896 +
           ('0x' || substr(d, 17, 8))::BIGINT * 32542976 +
           ('0x' || substr(d, 25, 8))::BIGINT * 68211456 +
           ('0x' || substr(d, 33, 8))::BIGINT * 43950336 +
           ('0x' || substr(d, 41, 8))::BIGINT * 9551616 +
           ('0x' || substr(d, 49, 8))::BIGINT * 94967296 +
           ('0x' || substr(d, 57, 8))::BIGINT * 1
       ) % 100000000 END AS player_names_hash
FROM h
