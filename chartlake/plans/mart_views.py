"""Mart views over the staging models, used between an input change and the next build.

Views must be defined in SQL. Each query returns the same result as the function of the same name
in ``marts``.
"""

from chartlake.functions.clinical import CHOLESTEROL_CODES, INFLUENZA, VITAL_SIGNS
from chartlake.sources.buckets import sql_text

_PATIENT_ID_SQL = "split_part(patient_reference, '/', 2)"
_EPOCH_DAY_SQL = "floor(unix_seconds(effective_at) / 86400)"
_VITAL_SIGN_COUNTS_SQL = f"""
    SELECT {_PATIENT_ID_SQL} AS patient_id, count(*) AS signs FROM {{stg_observation}}
    WHERE category = '{VITAL_SIGNS}' GROUP BY ALL"""

IMMUNIZATION_STATS = f"""
    WITH leaders AS (
        SELECT coalesce(vaccine_display, cvx_code) AS vaccine_name, count(*) AS administrations
        FROM {{stg_immunization}} GROUP BY ALL
        ORDER BY administrations DESC, vaccine_name NULLS LAST LIMIT 5
    )
    SELECT (
        SELECT count(DISTINCT {_PATIENT_ID_SQL}) FROM {{stg_immunization}}
        WHERE cvx_code IN ({", ".join(map(sql_text, INFLUENZA.codes))})
            OR vaccine_display RLIKE '(?i){INFLUENZA.keyword}'
    ) AS patients_with_influenza_vaccine, if(size(ranked) > 0, ranked.entry, NULL) AS top_5_vaccines
    FROM (
        SELECT sort_array(collect_list(struct(
            -administrations, isnull(vaccine_name), struct(vaccine_name, administrations) AS entry
        ))) AS ranked FROM leaders
    )"""

VITAL_SIGNS_PER_PATIENT = f"""
    SELECT try_divide(sum(signs)::decimal(20,0), count(*)::decimal(20,0))::decimal(10,2)
        AS avg_vital_signs_per_patient
    FROM ({_VITAL_SIGN_COUNTS_SQL})"""

RECENT_CHOLESTEROL_REPORT = f"""
    WITH reports AS (
        SELECT *, {_PATIENT_ID_SQL} AS patient_id, {_EPOCH_DAY_SQL} AS day FROM {{stg_diagnostic_report}}
    ), result_days AS (
        SELECT DISTINCT {_PATIENT_ID_SQL} AS patient_id, {_EPOCH_DAY_SQL} AS day FROM {{stg_observation}}
        WHERE code IN ({", ".join(map(sql_text, CHOLESTEROL_CODES))})
    ), last_of_day AS (
        SELECT patient_id, day,
            min(struct(-unix_micros(effective_at), diagnostic_report_id)) AS report
        FROM reports GROUP BY ALL
    ), chosen AS (
        SELECT min(report).diagnostic_report_id AS diagnostic_report_id
        FROM last_of_day JOIN result_days USING (patient_id, day) GROUP BY patient_id
    )
    SELECT patient_id, diagnostic_report_id, effective_at, code, resource
    FROM reports LEFT SEMI JOIN chosen USING (diagnostic_report_id)"""

PATIENT_PROFILE = f"""
    WITH doses AS (
        SELECT {_PATIENT_ID_SQL} AS patient_id, count(*) AS doses FROM {{stg_immunization}} GROUP BY ALL
    )
    SELECT * EXCEPT (resource, doses, signs), coalesce(doses, 0) AS immunization_count,
        coalesce(signs, 0) AS vital_sign_observation_count
    FROM {{stg_patient}} LEFT JOIN doses USING (patient_id)
        LEFT JOIN ({_VITAL_SIGN_COUNTS_SQL}) USING (patient_id)"""
