-- Enrollment rows with the number of rows in their member-month.
SELECT e.mbr_id, e.calendar_date, e.dual_ind, m.rows_in_month
FROM enrollment e
JOIN (SELECT mbr_id, calendar_date, COUNT(*) AS rows_in_month FROM enrollment GROUP BY 1, 2) m
  ON (e.mbr_id, e.calendar_date) = (m.mbr_id, m.calendar_date)
