SELECT * FROM claim_dx WHERE srv_dt BETWEEN '2021-01-01' AND '2021-12-31'
