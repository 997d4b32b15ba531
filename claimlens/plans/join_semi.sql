-- Claim lines with at least one diagnosis row.
SELECT * FROM claim_line WHERE claim_trans_id IN (SELECT claim_trans_id FROM claim_dx)
