-- Claim lines matching the delivery DRG or delivery procedure codes.
WITH codes AS (
  SELECT * FROM (VALUES ('DRG', '0539'), ('DRG', '0540'), ('DRG', '0541'), ('DRG', '0542'), ('DRG', '0560'),
                        ('PROC', '59400'), ('PROC', '59610')) AS t(code_type, code)
)
SELECT claim_trans_id, apr_drg, proc_cd_1, 'DRG' AS code_type
FROM claim_line JOIN codes ON apr_drg = code AND code_type = 'DRG'
UNION ALL
SELECT claim_trans_id, apr_drg, proc_cd_1, 'PROC'
FROM claim_line JOIN codes ON proc_cd_1 = code AND code_type = 'PROC'
