"""Predict seasonal influenza vaccine uptake using logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.vaccines import CURRENT_SEASON, season_start
from chartlake.functions.clinical import INFLUENZA
from chartlake.functions.references import event_patient_id
from chartlake.functions.times import utc_day
from chartlake.learning.features import (
    age_on,
    assemble_features,
    indicator,
    is_female,
    is_held_out,
)
from chartlake.operators.frames import with_pushdown_barrier, union_all
from chartlake.sources.scratch import materialize

_REG_PARAM = 0.01


def build_uptake_examples(
    patients: DataFrame,
    immunizations: DataFrame,
    observations: DataFrame,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Build each patient's features and label (``vaccinated`` on or after the season start).

    Features use only demographics and events dated before the season.
    """
    start = season_start(season)
    event_time = F.col("at")
    is_influenza = F.col("influenza")
    doses = immunizations.select(
        event_patient_id(),
        F.col("occurrence_at").alias("at"),
        INFLUENZA.matches().alias("influenza"),
    )
    observation_events = observations.select(
        event_patient_id(), F.col("effective_at").alias("at")
    )
    before_season = event_time < start
    in_last_season = (event_time < start) & (event_time >= season_start(season - 1))
    count_conditions = {
        "influenza_doses": before_season & is_influenza,
        "influenza_doses_last_season": in_last_season & is_influenza,
        "other_doses": before_season & ~is_influenza,
        "observations": before_season & is_influenza.isNull(),
        "observations_last_season": in_last_season & is_influenza.isNull(),
    }
    history = (
        with_pushdown_barrier(union_all([doses, observation_events]))
        .groupBy("patient_id")
        .agg(
            F.count_if(is_influenza & ~before_season).alias("season_doses"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
    )
    age = age_on(utc_day(start))
    joined = patients.drop("resource").join(history, "patient_id", "left").fillna(0)
    return joined.select(
        "patient_id",
        (F.col("season_doses") > 0).alias("vaccinated"),
        *[F.log1p(name).alias(name) for name in count_conditions],
        age.alias("age"),
        indicator(age >= 65).alias("senior"),
        is_female().alias("female"),
        indicator(F.col("deceased_at") < start).alias("deceased"),
    )


def predict_uptake(examples: DataFrame) -> DataFrame:
    """Fit on the training set and return a ``probability`` for each held-out patient.

    If the training set lacks either class, fall back to its Laplace-smoothed vaccination rate.
    """
    feature_cols = [
        name for name in examples.columns if name not in ("patient_id", "vaccinated")
    ]
    dataset = assemble_features(materialize(examples), feature_cols)
    training = dataset.filter(~is_held_out()).withColumn(
        "label", indicator(F.col("vaccinated"))
    )
    holdout = dataset.filter(is_held_out())

    positive_count, total_count = training.agg(
        F.count_if("vaccinated"), F.count("*")
    ).first()
    if positive_count in (0, total_count):
        probability = F.lit((positive_count + 1) / (total_count + 2))
    else:
        model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(training)
        holdout = model.transform(holdout)
        probability = vector_to_array("probability")[1]
    return holdout.select("patient_id", "vaccinated", probability.alias("probability"))
