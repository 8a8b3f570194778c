-- Training rows per set.
SELECT "set", CAST(count(*) AS BIGINT) AS num_rows
FROM ($training_data)
GROUP BY "set"
