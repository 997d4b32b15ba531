-- Claims naming more than one distinct NPI.
SELECT * FROM (SELECT tcn, COUNT(*) AS n, COUNT(DISTINCT bill_npi) AS u FROM claim_line GROUP BY 1) x WHERE u > 1
