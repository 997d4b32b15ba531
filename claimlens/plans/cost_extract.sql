-- Categorised claim cost records served in 2021.
SELECT * FROM cost_claim WHERE srv_dt BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2021-12-31 00:00:00'
