-- Characters 2 to 4 of each diagnosis code.
SELECT dx_cd, SUBSTR(dx_cd, 2, 3) AS dx_2_4 FROM claim_dx
