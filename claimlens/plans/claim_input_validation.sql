-- Claim lines fit for the studies: a member, a line id, and a line id held by no other row.
SELECT * FROM claim_line
WHERE mbr_id IS NOT NULL AND claim_trans_id IS NOT NULL
  AND claim_trans_id IN (SELECT claim_trans_id FROM claim_line GROUP BY claim_trans_id HAVING COUNT(*) = 1)
