-- First four characters of each diagnosis code.
SELECT dx_cd, LEFT(dx_cd, 4) AS dx4 FROM claim_dx
