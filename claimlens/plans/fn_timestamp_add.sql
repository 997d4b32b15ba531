-- Discharges moved back five years.
SELECT claim_trans_id, dsch_dt, dsch_dt - INTERVAL 5 YEAR AS lookback_start FROM claim_line
