-- Distinct claims, members and service times per NPI.
SELECT bill_npi, COUNT(DISTINCT tcn) AS claims, COUNT(DISTINCT mbr_id) AS members, COUNT(DISTINCT srv_dt) AS service_times
FROM claim_line GROUP BY 1
