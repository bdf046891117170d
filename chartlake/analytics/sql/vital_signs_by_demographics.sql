WITH totals AS (
    SELECT coalesce(gender, 'N/A') AS gender,
        coalesce(year(birth_date) // 10 * 10, -1)::INTEGER AS birth_decade,
        count(DISTINCT p.patient_id) AS patients,
        count(DISTINCT o.patient_id) AS measured_patients,
        count(o.patient_id) AS vital_signs
    FROM patients p LEFT JOIN observations o ON o.patient_id = p.patient_id AND o.is_vital_sign
    GROUP BY 1, 2
)
SELECT *,
    ((200 * vital_signs + patients) // (2 * patients) * 0.01)::DECIMAL(12, 2) AS avg_all,
    ((200 * vital_signs + measured_patients) // nullif(2 * measured_patients, 0) * 0.01)
        ::DECIMAL(12, 2) AS avg_measured
FROM totals
