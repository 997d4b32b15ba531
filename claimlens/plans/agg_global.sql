-- Counts and total paid over all lines.
SELECT COUNT(*) AS n, COUNT(DISTINCT mbr_id) AS members, SUM(net_pd_amt_without_pgp) AS net_paid FROM claim_line
