-- Member ids from three tables with a source tag.
SELECT mbr_id, 'enrollment' AS source FROM enrollment
UNION ALL SELECT mbr_id, 'claim_line' FROM claim_line
UNION ALL SELECT mbr_id, 'member_span' FROM member_span
