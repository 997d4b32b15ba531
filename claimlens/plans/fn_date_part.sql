-- Year and month of service.
SELECT claim_trans_id, CAST(DATE_PART('year', srv_dt) AS INTEGER) AS year, CAST(DATE_PART('month', srv_dt) AS INTEGER) AS month FROM claim_line
