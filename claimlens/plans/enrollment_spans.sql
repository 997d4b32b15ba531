WITH months AS (SELECT DISTINCT mbr_id, date_trunc('month', calendar_date)::DATE AS m FROM enrollment),
placed AS (SELECT *, m - to_months(ROW_NUMBER() OVER (PARTITION BY mbr_id ORDER BY m)::INT) AS island FROM months)
SELECT mbr_id, MIN(m) AS span_start, last_day(MAX(m)) AS span_end, COUNT(*) AS months FROM placed GROUP BY mbr_id, island
