"""Predict a patient's next total cholesterol using ridge regression on earlier readings."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.clinical import (
    CHOLESTEROL_UNIT,
    EFFECTIVE_AT,
    QUANTITY_FIELDS,
    TOTAL_CHOLESTEROL,
)
from chartlake.functions.documents import with_fields
from chartlake.functions.times import DAYS_PER_YEAR, descending_time_key
from chartlake.learning.features import (
    age_on,
    assemble_features,
    is_female,
    is_held_out,
)
from chartlake.operators.groups import with_group_aggregates
from chartlake.plans.reports import key_by_patient_day
from chartlake.sources.scratch import materialize

PLAUSIBLE_RANGE = (40, 700)

_FEATURES = [
    "usual",
    "last_change",
    "mean_change",
    "readings",
    "years_since",
    "age",
    "female",
]
_REG_PARAM = 1.0
_PRIOR_WEIGHT = 300.0


def build_cholesterol_examples(
    patients: DataFrame, observations: DataFrame
) -> DataFrame:
    """Build the target and features per patient with plausible readings on two or more UTC days.

    The target ``actual`` is the latest reading. Features use only readings from earlier days.
    """
    cholesterol = observations.filter(F.col("code") == TOTAL_CHOLESTEROL)
    parsed = with_fields(cholesterol, "resource", **EFFECTIVE_AT, **QUANTITY_FIELDS)
    readings = materialize(
        key_by_patient_day(
            parsed, "observation_id", "effective_at", *QUANTITY_FIELDS
        ).filter(
            (F.col("unit") == CHOLESTEROL_UNIT)
            & F.col("value").between(*PLAUSIBLE_RANGE)
        )
    )
    latest = F.min(
        F.struct(descending_time_key("effective_at"), "observation_id", "day", "value")
    )
    history = (
        with_group_aggregates(readings, ["patient_id"], target=latest)
        .filter("day < target.day")
        .groupBy("patient_id", "target")
        .agg(
            F.percentile_approx("value", 0.5).alias("usual"),
            F.avg("value").alias("mean"),
            F.count("*").alias("readings"),
            latest.alias("last"),
        )
    )
    return history.join(
        patients.select("patient_id", "gender", "birth_date"), "patient_id"
    ).select(
        "patient_id",
        "target.observation_id",
        F.col("target.value").alias("actual"),
        "usual",
        (F.col("last.value") - F.col("usual")).alias("last_change"),
        (F.col("mean") - F.col("usual")).alias("mean_change"),
        F.log("readings").alias("readings"),
        F.log1p(F.datediff("target.day", "last.day") / DAYS_PER_YEAR).alias(
            "years_since"
        ),
        age_on(F.col("target.day")).alias("age"),
        is_female().alias("female"),
    )


def predict_cholesterol(examples: DataFrame) -> DataFrame:
    """Fit on the training set and return a ``predicted`` value for each held-out patient.

    The model predicts the next reading's deviation from the patient's median (``usual``). Smaller
    training sets get stronger regularization; with no training data, the median is the prediction.
    """
    dataset = assemble_features(materialize(examples), _FEATURES)
    training = dataset.filter(~is_held_out()).withColumn(
        "label", F.col("actual") - F.col("usual")
    )
    holdout = dataset.filter(is_held_out())
    predicted = F.col("usual")

    if training_count := training.count():
        reg_param = _REG_PARAM + _PRIOR_WEIGHT / training_count
        model = LinearRegression(regParam=reg_param, solver="normal").fit(training)
        holdout = model.transform(holdout)
        predicted = predicted + F.col("prediction")
    return holdout.select(
        "patient_id", "observation_id", "actual", predicted.alias("predicted")
    )
