"""Clinical definitions shared across jobs."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.documents import instant, number, text
from chartlake.functions.times import utc_day
from chartlake.resources import VACCINE_CODING_PATH

# The observation category for vital signs, and the LOINC codes for cholesterol lab results.
VITAL_SIGNS = "vital-signs"
TOTAL_CHOLESTEROL = "2093-3"
LDL_CHOLESTEROL = "2089-1"
TRIGLYCERIDES = "2571-8"
CHOLESTEROL_CODES = (TOTAL_CHOLESTEROL, LDL_CHOLESTEROL, TRIGLYCERIDES)
CHOLESTEROL_UNIT = "mg/dL"

# Immunization statuses indicating that no dose was administered.
NOT_GIVEN_STATUSES = ("not-done", "entered-in-error")

SEASON_START_MONTH = 7

EFFECTIVE_AT = {"effective_at": instant("effectiveDateTime")}
QUANTITY_FIELDS = {
    "value": number("valueQuantity.value"),
    "unit": text("valueQuantity.unit"),
}
LOT_AND_SITE = {"lot_number": text("lotNumber"), "site": text("location.reference")}
VACCINE_FIELDS = {
    "cvx_code": text(f"{VACCINE_CODING_PATH}.code"),
    "vaccine_display": text(f"{VACCINE_CODING_PATH}.display"),
}


@dataclass(frozen=True)
class VaccineGroup:
    """A group of vaccines, matched by CVX ``codes`` or by ``keyword`` in the display text."""

    keyword: str
    codes: tuple[str, ...]

    def matches(self) -> Column:
        """Return whether ``cvx_code`` or ``vaccine_display`` matches this group; never null."""
        has_keyword = F.col("vaccine_display").rlike(f"(?i){re.escape(self.keyword)}")
        return F.coalesce(
            F.col("cvx_code").isin(*self.codes) | has_keyword, F.lit(False)
        )


# Seasonal influenza vaccine, matched by name or CVX code.
INFLUENZA = VaccineGroup("influenza", ("140",))


def is_vital_sign() -> Column:
    return F.col("category") == VITAL_SIGNS


def vaccine_name() -> Column:
    """Return the display text, falling back to the CVX code, then null. Empty strings are kept."""
    return F.coalesce("vaccine_display", "cvx_code").alias("vaccine_name")


def vaccine_label() -> Column:
    """Return the first non-empty value of the display text and CVX code, or ``Unknown``."""
    candidates = [
        F.nullif(F.col(column), F.lit("")) for column in ("vaccine_display", "cvx_code")
    ]
    return F.coalesce(*candidates, F.lit("Unknown")).alias("vaccine_name")


def season_of_day(day: Column) -> Column:
    """Return the start year of a date's vaccination season. Seasons start on July 1."""
    return F.year(day) - (F.month(day) < SEASON_START_MONTH).cast("int")


def season_of(timestamp: Column | str) -> Column:
    return season_of_day(utc_day(timestamp))
