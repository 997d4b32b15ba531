-- Current claim lines of all years, saved and read back.
SELECT * FROM claim_line WHERE latest_trans_ind = 'Y'
