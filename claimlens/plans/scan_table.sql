-- The whole claim line table.
SELECT * FROM claim_line
