-- Claim lines with a missing-NPI flag.
SELECT claim_trans_id, CASE WHEN bill_npi IS NULL THEN 1 ELSE 0 END AS npi_missing,
       CASE WHEN bill_npi IS NULL THEN 'NA' ELSE bill_npi END AS bill_npi
FROM claim_line
