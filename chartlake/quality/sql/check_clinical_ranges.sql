SELECT resource_id AS observation_id, patient_id, code, value, o.unit,
    CASE
        WHEN r.unit IS NOT NULL AND o.unit IS DISTINCT FROM r.unit THEN 'wrong_unit'
        WHEN value < low AND NOT isnan(low) THEN 'too_low'
        WHEN value > high AND NOT isnan(high) THEN 'too_high'
    END AS problem
FROM observations o JOIN clinical_ranges r USING (code)
WHERE value IS NOT NULL AND problem IS NOT NULL
