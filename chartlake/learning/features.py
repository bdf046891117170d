"""Holdout split and demographic features shared by the predictive models."""

from collections.abc import Iterable

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.times import DAYS_PER_YEAR

HOLDOUT_SUFFIXES = ("0", "1", "2", "3")

_DEFAULT_AGE = 45.0
_MAX_AGE = 110.0


def is_held_out() -> Column:
    """Return whether a patient is in the holdout set, based on the last character of their id."""
    return F.substring("patient_id", -1, 1).isin(*HOLDOUT_SUFFIXES)


def age_on(as_of_date: Column) -> Column:
    """Return age in years from ``birth_date``, or ``_DEFAULT_AGE`` if missing or implausible."""
    years = F.datediff(as_of_date, "birth_date") / DAYS_PER_YEAR
    return F.when(years.between(0, _MAX_AGE), years).otherwise(_DEFAULT_AGE)


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def is_female() -> Column:
    return indicator(F.col("gender").rlike("(?i)^female$"))


def assemble_features(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add the ``features`` vector column expected by MLlib estimators."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)
