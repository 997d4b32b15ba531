-- Claim lines whose payment type is not 'A', NULL included.
SELECT * FROM claim_line WHERE COALESCE(enct_pmt_type_cd, 'XXX') <> 'A'
