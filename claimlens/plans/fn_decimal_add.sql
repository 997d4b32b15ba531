-- Fee-for-service plus managed-care paid, NULLs as 0.
SELECT tcn, COALESCE(ffs_pd, 0) + COALESCE(mc_pd, 0) AS tot_pd FROM cost_claim
