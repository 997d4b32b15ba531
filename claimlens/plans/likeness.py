"""How much members without the waiver resemble those in it, learned from conditions and diagnoses.

The diagnosis code list finds lookalikes by codes that someone listed. This score learns which
codes go with the waiver instead, and so points to members whom the list misses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DisabilityStudy
from claimlens.functions.dates import date_lit, in_period
from claimlens.operators.joins import flag_membership, join_back, keep
from claimlens.plans.claims import current_claim_lines, enrollment_in_period
from claimlens.plans.disability import waiver_cohort
from claimlens.sources.sinks import replace_table
from claimlens.sources.tables import ClaimTables

#: Members are scored by the model of the other parts.
FOLDS = 4
#: Codes are hashed to so many features, which bounds the model whatever codes appear.
FEATURES = 1 << 13
#: Weight of the penalty on large coefficients. It keeps codes of few members from deciding a score.
PENALTY = 0.02


def enrolled_adults(t: ClaimTables, cfg: DisabilityStudy) -> DataFrame:
    """Members enrolled in the period and under the minimum age in none of its months."""
    ages = enrollment_in_period(t.enrollment, cfg.period).groupBy("mbr_id").agg(F.min("mbr_age").alias("youngest"))
    return ages.where(F.coalesce(F.col("youngest") >= cfg.min_age, F.lit(True))).select("mbr_id")


def evidence(t: ClaimTables, cfg: DisabilityStudy) -> DataFrame:
    """Members' distinct codes (mbr_id, code): conditions at the period's end, diagnoses on current lines and their categories."""
    conditions = t.member_condition.where(F.col("per_end_dt") == date_lit(cfg.period.end))
    lines = current_claim_lines(t.claim_line, cfg.period).where(F.col("mbr_id").isNotNull()).select("claim_trans_id", "mbr_id")
    dx = t.claim_dx.where(F.col("dx_cd").isNotNull()).select("claim_trans_id", F.upper(F.replace("dx_cd", F.lit("."))).alias("dx"))
    diagnosed = dx.join(lines, "claim_trans_id").select("mbr_id", "dx").distinct()
    named = [
        conditions.select("mbr_id", F.explode(F.array(F.concat(F.lit("edc "), "edc_cd"), F.concat(F.lit("mdc "), "mdc_cd"))).alias("code")),
        diagnosed.select("mbr_id", F.explode(F.array(F.concat(F.lit("dx "), "dx"), F.concat(F.lit("category "), F.left("dx", F.lit(3))))).alias("code")),
    ]
    return reduce(DataFrame.unionByName, named).dropna().distinct()


def likeness_scores(t: ClaimTables, cfg: DisabilityStudy, path: str) -> DataFrame:
    """Every enrolled adult's estimated chance of being in the waiver cohort, given their codes: (mbr_id, in_waiver, score).

    Logistic regression is fitted once for each part of the members, on all others, so no score knows its member's own cohort.
    Members without codes get the share that such members have by the model. Where the other parts hold no waiver
    member or nobody else, there is nothing to learn and the score is the share of waiver members among them, or 0. The members' features are saved at
    ``path``, as every fit passes over them several times.
    """
    adults = enrolled_adults(t, cfg)
    codes = keep(evidence(t, cfg), adults, "mbr_id").groupBy("mbr_id").agg(F.collect_list("code").alias("codes"))
    members = flag_membership(join_back(adults, codes, "mbr_id", "left"), waiver_cohort(t, cfg), "mbr_id", "in_waiver")
    members = members.withColumn("codes", F.coalesce("codes", F.array().cast("array<string>")))
    hashed = HashingTF(inputCol="codes", outputCol="features", numFeatures=FEATURES, binary=True).transform(members)
    part = F.pmod(F.xxhash64("mbr_id"), F.lit(FOLDS)).cast("int")
    rows = replace_table(hashed.select("mbr_id", "in_waiver", "features", part.alias("part")), path)
    sizes = {r["part"]: (r["n"], r["waiver"]) for r in rows.groupBy("part").agg(F.count("*").alias("n"), F.sum("in_waiver").alias("waiver")).collect()}
    scored = []
    for p in range(FOLDS):
        n, waiver = (sum(s[i] for k, s in sizes.items() if k != p) for i in (0, 1))
        own = rows.where(F.col("part") == p)
        if 0 < waiver < n:
            fit = LogisticRegression(labelCol="in_waiver", regParam=PENALTY, standardization=False, maxIter=50)
            own = fit.fit(rows.where(F.col("part") != p)).transform(own).withColumn("score", vector_to_array("probability")[1])
        else:
            own = own.withColumn("score", F.lit(waiver / n if n else 0.0))
        scored.append(own.select("mbr_id", "in_waiver", "score"))
    return reduce(DataFrame.unionByName, scored)
