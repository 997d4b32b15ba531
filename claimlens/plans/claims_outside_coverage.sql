WITH months AS (SELECT DISTINCT mbr_id, date_trunc('month', calendar_date) AS m FROM enrollment),
bounds AS (SELECT mbr_id, MIN(m) AS lo, MAX(m) AS hi FROM months GROUP BY mbr_id),
lines AS (
    SELECT l.*, CASE WHEN l.mbr_id IS NULL THEN 'NO MEMBER' WHEN b.mbr_id IS NULL THEN 'NEVER ENROLLED' WHEN m.mbr_id IS NOT NULL THEN 'COVERED'
        WHEN date_trunc('month', srv_dt) < lo THEN 'BEFORE' WHEN date_trunc('month', srv_dt) > hi THEN 'AFTER' ELSE 'GAP' END AS status
    FROM claim_line l LEFT JOIN bounds b ON b.mbr_id = l.mbr_id LEFT JOIN months m ON m.mbr_id = l.mbr_id AND m.m = date_trunc('month', srv_dt)
    WHERE latest_trans_ind = 'Y' AND srv_dt BETWEEN '2021-01-01' AND '2021-12-31')
SELECT status, claim_trans_src_cd, plan_id, COUNT(*) AS n_lines, COUNT(DISTINCT mbr_id) AS n_members,
    SUM(COALESCE(CASE claim_trans_src_cd WHEN 'E' THEN mc_rpt_plan_pd_amt WHEN 'C' THEN net_pd_amt_without_pgp END, 0)) AS paid
FROM lines GROUP BY ALL
