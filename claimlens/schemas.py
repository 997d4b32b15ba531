"""Declared schemas of the claims warehouse tables.

Codes stay text (``'0539'`` keeps its leading zero), money is ``decimal(20,2)``
and never a double, and service times are timestamps without a zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(20, 2)
STRING = StringType()
TS = TimestampNTZType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CLAIM_LINE = _schema(
    ("claim_trans_id", LONG),
    ("tcn", STRING),
    ("claim_line_num", INT),
    ("mbr_id", STRING),
    ("srv_dt", TS),
    ("dsch_dt", TS),
    ("latest_trans_ind", STRING),
    ("claim_trans_src_cd", STRING),
    ("claim_class_cd", STRING),
    ("bill_npi", STRING),
    ("plan_id", STRING),
    ("apr_drg", STRING),
    ("proc_cd_1", STRING),
    ("rate_cd", STRING),
    ("pl_of_srv_bill_type_cd", STRING),
    ("type_of_bill_digits_1_and_2_cd", STRING),
    ("enct_pmt_type_cd", STRING),
    ("net_pd_amt_without_pgp", MONEY),
    ("mc_rpt_plan_pd_amt", MONEY),
    ("mc_tot_rpt_plan_pd_amt", MONEY),
)

CLAIM_DX = _schema(("claim_trans_id", LONG), ("dx_cd", STRING), ("srv_dt", TS))

COST_CLAIM = _schema(
    ("tcn", STRING),
    ("mbr_id", STRING),
    ("srv_dt", TS),
    ("claim_trans_src_cd", STRING),
    ("telehealth_ind", INT),
    ("primary_care_ind", INT),
    ("mental_health_substance_use_disorder_ind", INT),
    ("level_0_category", STRING),
    ("level_1_category", STRING),
    ("ffs_pd", DecimalType(26, 8)),
    ("mc_pd", MONEY),
)

# The fifteen member attributes carried from the last enrolled month.
ENROLLMENT_ATTRIBUTES = (
    "mbr_age",
    "mbr_sex_desc",
    "race_description",
    "mc_ffs",
    "plan_name_std",
    "plan_type",
    "plan_group",
    "enrollment",
    "mbr_aid_catg_grp",
    "mbr_aid_catg_desc",
    "mbr_county_cd",
    "mbr_fiscal_county",
    "mbr_postal_cd",
    "hh_ind",
    "group_ind",
)

ENROLLMENT = _schema(
    ("mbr_id", STRING),
    ("calendar_date", DATE),
    ("dual_ind", STRING),
    ("mc_plan_id", STRING),
    ("mbr_age", INT),
    ("mbr_sex_desc", STRING),
    ("race_description", STRING),
    ("mc_ffs", STRING),
    ("plan_name_std", STRING),
    ("plan_type", STRING),
    ("plan_group", STRING),
    ("enrollment", STRING),
    ("mbr_aid_catg_grp", STRING),
    ("mbr_aid_catg_desc", STRING),
    ("mbr_county_cd", STRING),
    ("mbr_fiscal_county", STRING),
    ("mbr_postal_cd", STRING),
    ("hh_ind", STRING),
    ("group_ind", STRING),
)

COUNTY_MONTH = _schema(
    ("mbr_id", STRING), ("month", DATE), ("mbr_res_county", STRING), ("oud_ind", INT)
)

MEMBER_SPAN = _schema(
    ("mbr_id", STRING),
    ("mbr_exc_cd", STRING),
    ("prov_id", STRING),
    ("exc_beg_dt", DATE),
    ("exc_end_dt", DATE),
    ("exc_status_cd", INT),
    ("latest_trans_ind", STRING),
)

MEMBER_CONDITION = _schema(
    ("mbr_id", STRING),
    ("edc_cd", STRING),
    ("mdc_cd", STRING),
    ("edc_type_cd", STRING),
    ("per_end_dt", DATE),
)

# Cost measures of the member cost model, in the order reports list them.
COST_AMOUNTS = (
    "act_er_amt",
    "act_ip_admit_amt",
    "act_outpat_amt",
    "act_pharm_amt",
    "act_prof_amt",
    "act_snf_amt",
    "act_ppa_amt",
    "act_ppr_amt",
    "act_pps_allow_amt",
    "act_ppv_amt",
    "act_tot_medc_amt",
    "act_tot_amt",
)
COST_COUNTS = ("act_ip_admit_cnt", "act_ppa_cnt", "act_ppr_cnt", "act_pps_cnt", "act_ppv_cnt")
COST_MEASURES = COST_AMOUNTS + COST_COUNTS

MEMBER_COST = _schema(
    ("mbr_id", STRING),
    ("prog_aud_id", LONG),
    ("crg_model", STRING),
    ("price_type_cd", STRING),
    ("mcaid_prog_type_cd", STRING),
    *[(name, MONEY) for name in COST_AMOUNTS],
    *[(name, LONG) for name in COST_COUNTS],
)

COST_RUN = _schema(
    ("prog_aud_id", LONG), ("latest_msr_per_aud_ind", STRING), ("srv_end_dt", DATE)
)

CONDITION_REF = _schema(
    ("edc_cd", STRING), ("crg_grpr_version", STRING), ("edc_desc", STRING), ("mdc_desc", STRING)
)

RATE_REF = _schema(("rate_cd", STRING), ("rate_desc", STRING))

PROVIDER_NAME = _schema(("prov_id", STRING), ("prov_name_type_cd", STRING), ("prov_name", STRING))

PROVIDER_NPI = _schema(("npi", STRING), ("prov_name", STRING))

PROVIDER_CLASS = _schema(
    ("npi", STRING), ("npi_prof_class_cd", STRING), ("npi_prim_prof_ind", STRING)
)

CODE_SET = _schema(("code_type", STRING), ("code", STRING))

TABLES: dict[str, StructType] = {
    "claim_line": CLAIM_LINE,
    "claim_dx": CLAIM_DX,
    "cost_claim": COST_CLAIM,
    "enrollment": ENROLLMENT,
    "county_month": COUNTY_MONTH,
    "member_span": MEMBER_SPAN,
    "member_condition": MEMBER_CONDITION,
    "member_cost": MEMBER_COST,
    "cost_run": COST_RUN,
    "condition_ref": CONDITION_REF,
    "rate_ref": RATE_REF,
    "provider_name": PROVIDER_NAME,
    "provider_npi": PROVIDER_NPI,
    "provider_class": PROVIDER_CLASS,
    "code_set": CODE_SET,
}
