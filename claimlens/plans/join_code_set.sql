-- Claim lines joined to a rate code set that lists 3130 twice.
WITH codes AS (
  SELECT * FROM (VALUES ('RATE', '3130'), ('RATE', '3131'), ('RATE', '3132'), ('RATE', '3133'), ('RATE', '3134'),
                        ('RATE', '3135'), ('RATE', '3136'), ('RATE', '3137'), ('RATE', '3130')) AS t(code_type, code)
)
SELECT claim_trans_id, rate_cd FROM claim_line JOIN codes ON rate_cd = code AND code_type = 'RATE'
