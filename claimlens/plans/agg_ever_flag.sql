-- Per member: ever dual, always managed care.
SELECT mbr_id, MAX(CASE WHEN dual_ind = 'Dual' THEN 1 ELSE 0 END) AS ever_dual,
       MIN(CASE WHEN LEFT(mc_ffs, 1) = 'M' THEN 1 ELSE 0 END) AS always_managed
FROM enrollment GROUP BY 1
