-- Current active spans of the waiver and care-coordination codes overlapping 2021.
SELECT * FROM member_span
WHERE mbr_exc_cd IN ('95', '46', 'I5', 'I6', 'I7', 'I8', 'I9') AND exc_status_cd = 1 AND latest_trans_ind = 'Y'
  AND exc_beg_dt <= DATE '2021-12-31' AND exc_end_dt >= DATE '2021-01-01'
