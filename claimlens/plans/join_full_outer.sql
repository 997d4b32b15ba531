-- Members ever enrolled vs members ever billed.
SELECT COUNT(*) AS n,
       COUNT(*) FILTER (WHERE b.present IS NULL) AS left_only,
       COUNT(*) FILTER (WHERE a.present IS NULL) AS right_only,
       COUNT(*) FILTER (WHERE a.present = 1 AND b.present = 1) AS both
FROM (SELECT DISTINCT mbr_id, 1 AS present FROM enrollment) a
FULL OUTER JOIN (SELECT DISTINCT mbr_id, 1 AS present FROM claim_line) b ON a.mbr_id = b.mbr_id
