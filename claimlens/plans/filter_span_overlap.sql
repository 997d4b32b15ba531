-- Programme spans overlapping 2021.
SELECT * FROM member_span WHERE exc_beg_dt <= DATE '2021-12-31' AND exc_end_dt >= DATE '2021-01-01'
