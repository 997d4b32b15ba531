-- Member id and discharge time as text.
SELECT claim_trans_id, mbr_id || dsch_dt AS delivery_key FROM claim_line
