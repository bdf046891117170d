WITH versions AS (
    SELECT patient_id, stored_version AS version, doc, false AS deleted FROM patients
    UNION ALL
    SELECT patient_id, m.resource_version, m.doc, m.change_type = 'delete'
    FROM usable_messages m LEFT JOIN patients p USING (patient_id)
    WHERE m.resource_type = 'Patient'
        AND (p.origin IS NULL OR m.resource_version > p.stored_version)
    QUALIFY m.message_id = max(m.message_id) OVER (PARTITION BY patient_id, m.resource_version)
),
turning_points AS (
    SELECT patient_id, version, deleted, doc ->> 'gender' AS gender,
        doc ->> '$.name[0].family' AS family_name, doc ->> '$.address[0].city' AS city
    FROM versions
    WINDOW history AS (PARTITION BY patient_id ORDER BY version)
    QUALIFY deleted OR lag(deleted, 1, true) OVER history
        OR [gender, family_name, city]
            IS DISTINCT FROM lag([gender, family_name, city]) OVER history
)
SELECT patient_id, version AS from_version,
    lead(version) OVER (PARTITION BY patient_id ORDER BY version) AS to_version,
    gender, family_name, city, to_version IS NULL AS is_current
FROM turning_points
QUALIFY NOT deleted
