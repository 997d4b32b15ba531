-- Claim lines with the NPI's primary class.
SELECT ct.bill_npi, ct.claim_trans_id, npi.npi_prof_class_cd
FROM claim_line ct
LEFT JOIN (SELECT npi, MAX(npi_prof_class_cd) AS npi_prof_class_cd FROM provider_class
           WHERE npi_prim_prof_ind = 'Y' AND npi IS NOT NULL GROUP BY 1) npi ON ct.bill_npi = npi.npi
