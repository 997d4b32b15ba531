-- All diagnoses with their claim line and every name of its billing provider.
SELECT ct.mbr_id, dx.claim_trans_id, dx.dx_cd, p.npi, p.prov_name
FROM claim_dx dx
JOIN claim_line ct ON ct.claim_trans_id = dx.claim_trans_id
JOIN provider_npi p ON p.npi = ct.bill_npi
