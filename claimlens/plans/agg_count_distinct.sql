-- Distinct members per plan.
SELECT plan_id, COUNT(DISTINCT mbr_id) AS members FROM claim_line GROUP BY 1
