"""Study periods and study parameters.

A ``Period`` is a closed range of calendar days. Timestamp columns are in it
when ``start 00:00 <= value <= end 00:00`` (so later times on the last day fall
outside, as the studies have always counted), date columns when
``start <= value <= end``.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"period ends before it starts: {self.start} .. {self.end}")

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(dt.date(year, 1, 1), dt.date(year, 12, 31))

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date) -> "Period":
        return cls(_as_date(start), _as_date(end))

    def shifted_start(self, years: int) -> dt.date:
        """The start moved by whole years; 29 February falls back to the 28th."""
        return add_years(self.start, years)


def _as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def add_years(day: dt.date, years: int) -> dt.date:
    year = day.year + years
    last = calendar.monthrange(year, day.month)[1]
    return day.replace(year=year, day=min(day.day, last))


# Diagnosis prefixes that mark opioid use disorder (dependence and abuse).
OUD_DX_PREFIXES = ("F111", "F112")

# Chronic condition type codes and the labels reports give them.
CHRONIC_TYPES = {"C": "Chronic", "MC": "Major Chronic", "DC": "Dominant Chronic"}

# Grouper version whose descriptions the condition reports use.
CONDITION_REF_VERSION = "2.10"


@dataclass(frozen=True)
class OpioidStudy:
    """Chronic conditions among members with opioid use disorder, state and one county."""

    period: Period = Period.year(2021)
    county: str = "ERIE"
    dx_prefixes: tuple[str, ...] = OUD_DX_PREFIXES


# Programme span codes: the disability waiver and care coordination / health homes.
WAIVER_SPAN_CODES = ("95", "46")
CARE_SPAN_CODES = ("I5", "I6", "I7", "I8", "I9")
# Major diagnostic categories tied to qualifying developmental conditions.
DISABILITY_MDC_CODES = ("011", "152")


@dataclass(frozen=True)
class DisabilityStudy:
    """Adults with a developmental-disability diagnosis outside the waiver vs waiver members.

    The diagnosis and waiver rate codes are not part of the parameters: they are
    the rows of the programme's code set (``sources.codes``) with code types
    ``dx_code_type`` and ``rate_code_type``, passed to the study as a DataFrame.
    """

    period: Period = Period.year(2021)
    dx_code_type: str = "IDD-DX"
    rate_code_type: str = "OPWDD-RATE"
    min_age: int = 21
    waiver_span_codes: tuple[str, ...] = WAIVER_SPAN_CODES
    care_span_codes: tuple[str, ...] = CARE_SPAN_CODES
    mdc_codes: tuple[str, ...] = DISABILITY_MDC_CODES
    cost_model: str = "Q"
    price_type: str = "REAL"
    programme_type: str = "STATEWIDE"
    provider_name_type: str = "P"


# Delivery DRGs (APR-DRG): cesarean with and without sterilisation, vaginal deliveries.
DELIVERY_DRGS = ("0539", "0540", "0541", "0542", "0560")
CESAREAN_DRGS = ("0539", "0540")
# Global obstetric care procedure codes: vaginal delivery, and after a previous cesarean.
DELIVERY_PROCEDURES = ("59400", "59610")
# Fee-for-service rate codes that are not hospital delivery stays.
EXCLUDED_FFS_RATES = ("3130", "3131", "3132", "3133", "3134", "3135", "3136", "3137")
# Inpatient bill types.
INPATIENT_BILL_TYPES = ("11", "12", "41")

# Diagnoses that take a delivery out of the cesarean measure denominator:
# multiple gestation; complications and previous cesarean; low gestational age.
EXCLUSION_DX_PREFIXES = (
    "O30",
    "O311", "O312", "O318", "O321", "O322", "O323", "O328", "O329", "O364", "O601", "O632",
    "O641", "O642", "O643", "O644", "O648", "O649", "O661", "O666", "Z371", "Z372", "Z373",
    "Z374", "Z377",
    "O4403", "O4413", "O4423", "O4433", "Z3750", "Z3751", "Z3752", "Z3753", "Z3754", "Z3759",
    "Z3760", "Z3761", "Z3762", "Z3763", "Z3764", "Z3769", "O3421", "O6641", "O3422",
    "Z3A0", "Z3A1", "Z3A2",
)
EXCLUSION_DX_EXACT = ("Z3A30", "Z3A31", "Z3A32", "Z3A33", "Z3A34", "Z3A35", "Z3A36")


@dataclass(frozen=True)
class MaternityStudy:
    """Preventable cesarean measure, delivery billing and delivery-provider attribution."""

    period: Period = Period.of("2019-01-01", "2021-12-31")
    report_year: int = 2021
    lookback_years: int = 5
    separate_event_days: int = 180
    delivery_drgs: tuple[str, ...] = DELIVERY_DRGS
    cesarean_drgs: tuple[str, ...] = CESAREAN_DRGS
    delivery_procedures: tuple[str, ...] = DELIVERY_PROCEDURES
    excluded_ffs_rates: tuple[str, ...] = EXCLUDED_FFS_RATES
    inpatient_bill_types: tuple[str, ...] = INPATIENT_BILL_TYPES
    exclusion_prefixes: tuple[str, ...] = EXCLUSION_DX_PREFIXES
    exclusion_exact: tuple[str, ...] = EXCLUSION_DX_EXACT
    inpatient_class: str = "61"
    professional_class: str = "60"
    excluded_payment_type: str = "A"
