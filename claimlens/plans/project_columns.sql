-- Enrollment columns renamed and extended.
SELECT mbr_id, calendar_date AS month, 'enrollment' AS source, mbr_age + 1 AS age_next_year, mc_ffs
FROM enrollment
