-- Distinct discharges and cesarean deliveries per NPI.
SELECT bill_npi, COUNT(DISTINCT mbr_id || dsch_dt) AS discharges,
       COUNT(DISTINCT CASE WHEN apr_drg IN ('0539', '0540') THEN mbr_id || dsch_dt END) AS cesareans
FROM claim_line GROUP BY 1
