-- Member-months held by more than one enrollment row, with the number of distinct rows.
SELECT mbr_id, calendar_date, COUNT(*) AS n, COUNT(DISTINCT e) AS n_variants
FROM enrollment e
GROUP BY mbr_id, calendar_date
HAVING COUNT(*) > 1
