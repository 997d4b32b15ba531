-- Each member's latest span of any kind.
SELECT mbr_id, mbr_exc_cd, prov_id, exc_beg_dt, exc_end_dt FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY mbr_id ORDER BY exc_beg_dt DESC NULLS LAST, exc_end_dt DESC NULLS LAST,
                               mbr_exc_cd ASC NULLS LAST, prov_id ASC NULLS LAST) AS rn
  FROM member_span
) x WHERE rn = 1
