-- Missing NPIs as 'NA', missing amounts as 0.
SELECT claim_trans_id, COALESCE(bill_npi, 'NA') AS bill_npi, COALESCE(net_pd_amt_without_pgp, 0) AS net_paid FROM claim_line
