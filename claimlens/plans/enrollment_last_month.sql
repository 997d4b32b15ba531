-- Every enrollment row at each member's last enrolled month of 2021.
SELECT e.*
FROM enrollment e
JOIN (SELECT mbr_id, MAX(calendar_date) AS last_month FROM enrollment
      WHERE calendar_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
      GROUP BY mbr_id) l
  ON e.mbr_id = l.mbr_id AND e.calendar_date = l.last_month
