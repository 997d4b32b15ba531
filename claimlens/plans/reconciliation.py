"""Does the cost extract carry the claims, and at the same amounts?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import Period
from claimlens.functions.expressions import add_nulls_as_zero, paid_by_source
from claimlens.operators.reconciliation import reconcile_amounts
from claimlens.plans.claims import current_claim_lines


def cost_extract_reconciliation(claim_line: DataFrame, extract: DataFrame, period: Period) -> DataFrame:
    """Each claim of the period's current lines or of its cost extract, with rows and paid amounts of both sides.

    ``status`` names the side a claim is missing on. Lines and records add up to the rows of either side, so
    nothing is left out of the comparison.
    """
    paid = paid_by_source("claim_trans_src_cd", "mc_rpt_plan_pd_amt", "net_pd_amt_without_pgp")
    claims = reconcile_amounts(
        current_claim_lines(claim_line, period), extract, "tcn", paid, add_nulls_as_zero("ffs_pd", "mc_pd")
    )
    status = F.when(F.col("right_rows") == 0, "CLAIMS ONLY").when(F.col("left_rows") == 0, "EXTRACT ONLY").otherwise("BOTH")
    return claims.select(
        "tcn",
        status.alias("status"),
        F.col("left_rows").alias("n_lines"),
        F.col("right_rows").alias("n_records"),
        F.col("left_sum").cast("decimal(30,2)").alias("claim_pd"),
        F.col("right_sum").cast("decimal(37,8)").alias("extract_pd"),
        (F.col("right_sum") - F.col("left_sum")).cast("decimal(38,8)").alias("diff_pd"),
    )
