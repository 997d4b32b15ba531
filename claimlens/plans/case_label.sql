-- Condition rows with type labels and a chronic flag.
SELECT mbr_id, edc_cd, edc_type_cd,
  CASE WHEN edc_type_cd = 'C' THEN 'Chronic' WHEN edc_type_cd = 'MC' THEN 'Major Chronic'
       WHEN edc_type_cd = 'DC' THEN 'Dominant Chronic' END AS edc_type,
  CASE WHEN edc_type_cd IN ('C', 'MC', 'DC') THEN 1 ELSE 0 END AS chronic
FROM member_condition
