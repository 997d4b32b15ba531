-- Distinct discharges per NPI.
SELECT bill_npi, COUNT(DISTINCT mbr_id || dsch_dt) AS discharges FROM claim_line GROUP BY 1
