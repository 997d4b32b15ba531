-- Per member extremes of time, line number and NPI.
SELECT mbr_id, MIN(srv_dt) AS first_srv_dt, MAX(srv_dt) AS last_srv_dt, MIN(claim_line_num) AS min_line,
       MAX(claim_line_num) AS max_line, MIN(bill_npi) AS min_npi, MAX(bill_npi) AS max_npi
FROM claim_line GROUP BY 1
