WITH c AS (
    SELECT tcn, COUNT(*) AS n, SUM(COALESCE(CASE claim_trans_src_cd WHEN 'E' THEN mc_rpt_plan_pd_amt WHEN 'C' THEN net_pd_amt_without_pgp END, 0)) AS pd
    FROM claim_line WHERE latest_trans_ind = 'Y' AND srv_dt BETWEEN '2021-01-01' AND '2021-12-31' GROUP BY tcn),
x AS (
    SELECT tcn, COUNT(*) AS n, SUM(COALESCE(ffs_pd, 0) + COALESCE(mc_pd, 0)) AS pd
    FROM cost_claim WHERE srv_dt BETWEEN '2021-01-01' AND '2021-12-31' GROUP BY tcn)
SELECT COALESCE(c.tcn, x.tcn) AS tcn, CASE WHEN x.tcn IS NULL THEN 'CLAIMS ONLY' WHEN c.tcn IS NULL THEN 'EXTRACT ONLY' ELSE 'BOTH' END AS status,
    COALESCE(c.n, 0) AS n_lines, COALESCE(x.n, 0) AS n_records, COALESCE(c.pd, 0) AS claim_pd, COALESCE(x.pd, 0) AS extract_pd,
    COALESCE(x.pd, 0) - COALESCE(c.pd, 0) AS diff_pd
FROM c FULL JOIN x ON c.tcn = x.tcn
