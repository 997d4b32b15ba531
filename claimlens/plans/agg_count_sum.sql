-- Lines and net paid per source and class.
SELECT claim_trans_src_cd, claim_class_cd, COUNT(*) AS n, SUM(net_pd_amt_without_pgp) AS net_paid
FROM claim_line GROUP BY 1, 2
