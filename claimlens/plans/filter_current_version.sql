-- Current claim lines and current active spans, counted.
SELECT 'claim_line' AS table_name, COUNT(*) AS n FROM claim_line WHERE latest_trans_ind = 'Y'
UNION ALL
SELECT 'member_span', COUNT(*) FROM member_span WHERE latest_trans_ind = 'Y' AND exc_status_cd = 1
