-- Rejected history entries per reason.
SELECT reason, CAST(count(*) AS BIGINT) AS num_rows
FROM ($quarantine_histories)
GROUP BY reason
