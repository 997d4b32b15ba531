-- Condition rows with version 2.10 descriptions.
SELECT mc.*, ref.edc_desc, ref.mdc_desc
FROM member_condition mc
LEFT JOIN condition_ref ref ON mc.edc_cd = ref.edc_cd AND ref.crg_grpr_version = '2.10'
