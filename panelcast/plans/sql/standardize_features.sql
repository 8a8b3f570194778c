-- The numeric model inputs scaled by the mean and population spread of
-- their non-NULL train values (a zero spread counts as 1).
WITH td AS ($training_data),
st AS (SELECT $stats FROM td WHERE "set" = 'train')
SELECT td.player_id, td.gameweek, td."set",
       $scaled
FROM td
CROSS JOIN st
WHERE td."set" IN ('train', 'test')
