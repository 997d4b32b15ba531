-- Lines served on or after 2021-01-01.
SELECT claim_trans_id, srv_dt FROM claim_line WHERE srv_dt >= '2021-01-01'::TIMESTAMP
