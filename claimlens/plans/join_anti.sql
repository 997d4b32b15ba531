-- Claim lines of members with no programme span (NOT IN).
SELECT claim_trans_id, mbr_id FROM claim_line
WHERE mbr_id NOT IN (SELECT mbr_id FROM member_span)
