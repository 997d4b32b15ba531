-- Per member enrolled in 2021: last month, member months and dual eligibility in any month.
SELECT mbr_id,
       MAX(calendar_date) AS calendar_date,
       COUNT(*) AS member_months,
       CAST(CASE WHEN SUM(CASE WHEN dual_ind = 'Dual' THEN 1 ELSE 0 END) > 0 THEN 1 ELSE 0 END AS INTEGER) AS ever_dual
FROM enrollment
WHERE calendar_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
GROUP BY mbr_id
