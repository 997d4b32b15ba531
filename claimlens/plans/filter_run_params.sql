-- Claim lines within the run parameter bounds.
WITH run AS (SELECT TIMESTAMP '2021-01-01 00:00:00' AS start_dt, TIMESTAMP '2021-12-31 00:00:00' AS end_dt)
SELECT * FROM claim_line
WHERE srv_dt BETWEEN (SELECT start_dt FROM run) AND (SELECT end_dt FROM run)
