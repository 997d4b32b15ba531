-- Lines with the run date.
SELECT claim_trans_id, CURRENT_DATE AS run_dt FROM claim_line
