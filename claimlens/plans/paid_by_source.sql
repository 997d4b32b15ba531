-- Paid amount per line by source.
SELECT claim_trans_id, claim_trans_src_cd,
  CASE WHEN claim_trans_src_cd = 'E' THEN mc_rpt_plan_pd_amt
       WHEN claim_trans_src_cd = 'C' THEN net_pd_amt_without_pgp ELSE 0 END AS paid_amt
FROM claim_line
