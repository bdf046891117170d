-- Half-up rounding in whole numbers, because DuckDB divides decimals as doubles.
SELECT ((200 * signs + measured) // nullif(2 * measured, 0) * 0.01)::DECIMAL(10, 2)
    AS avg_vital_signs_per_patient
FROM (
    SELECT count(*) AS signs, count(DISTINCT patient_id) AS measured
    FROM observations WHERE is_vital_sign
)
