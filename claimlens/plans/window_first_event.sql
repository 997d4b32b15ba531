-- Lines flagged at the member's earliest discharge.
SELECT claim_trans_id, mbr_id, dsch_dt,
       CASE WHEN dsch_dt = MIN(dsch_dt) OVER (PARTITION BY mbr_id) THEN 1 ELSE 0 END AS first_ind
FROM claim_line
