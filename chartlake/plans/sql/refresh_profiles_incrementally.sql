WITH counts AS (
    SELECT side, patient_id,
        count(*) FILTER (resource_type = 'Immunization') AS doses,
        count(*) FILTER (is_vital_sign) AS signs
    FROM (
        SELECT 'old' AS side, * FROM stored
        UNION ALL BY NAME
        SELECT 'new' AS side, * FROM stored_after_feed
    )
    GROUP BY side, patient_id HAVING bool_or(resource_type = 'Patient')
)
SELECT patient_id,
    CASE
        WHEN old.side IS NULL THEN 'added'
        WHEN new.side IS NULL THEN 'removed'
        WHEN old.doses != new.doses OR old.signs != new.signs THEN 'recounted'
    END AS change,
    old.doses AS old_immunizations, old.signs AS old_vital_signs,
    new.doses AS new_immunizations, new.signs AS new_vital_signs
FROM (FROM counts WHERE side = 'old') old
FULL JOIN (FROM counts WHERE side = 'new') new USING (patient_id)
WHERE change IS NOT NULL
