-- Distinct member, plan and delivery system combinations.
SELECT DISTINCT mbr_id, mc_plan_id, mc_ffs FROM enrollment
