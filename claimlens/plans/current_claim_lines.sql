-- Current claim line versions served between 2021-01-01 00:00 and 2021-12-31 00:00.
SELECT * FROM claim_line
WHERE latest_trans_ind = 'Y'
  AND srv_dt BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2021-12-31 00:00:00'
