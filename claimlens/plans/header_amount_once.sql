-- Claim totals counted once per claim.
SELECT tcn, SUM(CASE WHEN claim_line_num = 1 THEN mc_tot_rpt_plan_pd_amt ELSE 0 END) AS claim_total
FROM claim_line GROUP BY tcn
