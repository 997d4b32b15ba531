-- Plan-paid per plan, all and encounters only.
SELECT plan_id, SUM(mc_rpt_plan_pd_amt) AS plan_paid,
       SUM(CASE WHEN claim_trans_src_cd = 'E' THEN mc_rpt_plan_pd_amt ELSE 0 END) AS encounter_plan_paid
FROM claim_line GROUP BY 1
