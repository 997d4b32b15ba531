-- Fee-for-service lines with a rate outside the excluded list.
SELECT * FROM claim_line WHERE claim_trans_src_cd = 'C' AND rate_cd NOT IN ('3130', '3131', '3132', '3133', '3134', '3135', '3136', '3137')
