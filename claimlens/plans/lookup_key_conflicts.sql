-- Lookup keys held by more than one row in the provider name, condition description and cost run tables.
SELECT 'provider_npi' AS lookup, npi AS key_value, COUNT(*) AS n, COUNT(DISTINCT p) AS n_distinct
FROM provider_npi p GROUP BY npi HAVING COUNT(*) > 1
UNION ALL
SELECT 'condition_ref', edc_cd || '|' || crg_grpr_version, COUNT(*), COUNT(DISTINCT r)
FROM condition_ref r GROUP BY edc_cd, crg_grpr_version HAVING COUNT(*) > 1
UNION ALL
SELECT 'cost_run', CAST(prog_aud_id AS VARCHAR), COUNT(*), COUNT(DISTINCT c)
FROM cost_run c GROUP BY prog_aud_id HAVING COUNT(*) > 1
