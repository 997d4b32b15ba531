-- Absolute calendar days from service to discharge.
SELECT claim_trans_id, CAST(ABS(DATE_DIFF('day', CAST(srv_dt AS DATE), CAST(dsch_dt AS DATE))) AS INTEGER) AS days FROM claim_line
