-- Lines per NPI, largest first.
SELECT bill_npi, COUNT(*) AS n FROM claim_line GROUP BY 1 ORDER BY n DESC, bill_npi ASC NULLS LAST
