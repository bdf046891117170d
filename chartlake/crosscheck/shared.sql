WITH clinical_types (resource_type, table_name, model, key_column, load_order) AS (
    VALUES
        ('Patient', 'raw_patient', 'stg_patient', 'patient_id', 1),
        ('Immunization', 'raw_immunization', 'stg_immunization', 'immunization_id', 2),
        ('Observation', 'raw_observation', 'stg_observation', 'observation_id', 3),
        ('DiagnosticReport', 'raw_diagnostic_report', 'stg_diagnostic_report',
            'diagnostic_report_id', 4)
),

-- Every JSON text, wherever it is kept, so that the rules for reading one are stated once.
texts AS NOT MATERIALIZED (
    SELECT 'raw_patient' AS origin, 'Patient' AS resource_type, patient_id AS resource_id, resource
    FROM raw_patient
    UNION ALL BY NAME
    SELECT 'raw_immunization' AS origin, 'Immunization' AS resource_type,
        * RENAME (immunization_id AS resource_id)
    FROM raw_immunization
    UNION ALL BY NAME
    SELECT 'raw_observation' AS origin, 'Observation' AS resource_type,
        * RENAME (observation_id AS resource_id)
    FROM raw_observation
    UNION ALL BY NAME
    SELECT 'raw_diagnostic_report' AS origin, 'DiagnosticReport' AS resource_type,
        * RENAME (diagnostic_report_id AS resource_id)
    FROM raw_diagnostic_report
    UNION ALL BY NAME
    SELECT 'raw_location' AS origin, 'Location' AS resource_type,
        * RENAME (location_id AS resource_id)
    FROM raw_location
    UNION ALL BY NAME
    SELECT 'export' AS origin, * RENAME (line AS resource),
        regexp_extract(file_name, '^([A-Za-z]+)\.[0-9]+\.ndjson$', 1) AS resource_type
    FROM export_lines
    UNION ALL BY NAME
    SELECT DISTINCT 'feed' AS origin, * RENAME (payload AS resource)
    FROM resource_feed
),

-- Passing through VARIANT keeps the last of a repeated name and sorts the members. Trailing commas
-- and NaN, which DuckDB tolerates, are looked for outside the strings.
documents AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN json_type(try_cast(resource AS JSON)) = 'OBJECT' AND NOT regexp_matches(
            regexp_replace(resource, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf'
        ) THEN try_cast(resource AS JSON)::VARIANT::JSON END AS doc
    FROM texts
),

written AS NOT MATERIALIZED (
    SELECT * REPLACE (
            if(origin = 'export', doc ->> 'id', resource_id) AS resource_id,
            CASE
                WHEN origin LIKE 'raw%' OR resource_type = 'Patient' THEN patient_reference
                WHEN resource_type IN ('Observation', 'DiagnosticReport')
                    THEN doc ->> '$.subject.reference'
                ELSE doc ->> '$.patient.reference'
            END AS patient_reference,
            CASE
                WHEN origin LIKE 'raw%' THEN category
                WHEN resource_type = 'Observation' THEN doc ->> '$.category[0].coding[0].code'
            END AS category,
            CASE
                WHEN resource_type = 'Immunization' THEN doc ->> '$.vaccineCode.coding[0].code'
                WHEN origin LIKE 'raw%' THEN code
                ELSE doc ->> '$.code.coding[0].code'
            END AS code
        ),
        doc ->> '$.vaccineCode.coding[0].display' AS display,
        doc ->> CASE resource_type
            WHEN 'Patient' THEN 'birthDate'
            WHEN 'Immunization' THEN 'occurrenceDateTime'
            WHEN 'AllergyIntolerance' THEN 'recordedDate'
            WHEN 'Device' THEN 'manufactureDate'
            ELSE 'effectiveDateTime'
        END AS time_text,
        doc ->> if(resource_type = 'Device', 'expirationDate', 'deceasedDateTime') AS end_text
    FROM documents
),

resources AS NOT MATERIALIZED (
    SELECT *,
        [
            CASE WHEN t NOT LIKE '0000%' AND regexp_full_match(
                t, '\d{4}(-\d\d(-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?)?'
            ) THEN try_cast(t || CASE
                WHEN length(t) = 4 THEN '-01-01T00:00:00Z'
                WHEN length(t) = 7 THEN '-01T00:00:00Z'
                WHEN length(t) = 10 THEN 'T00:00:00Z'
                WHEN regexp_matches(t, '(Z|[+-]\d\d:\d\d)$') THEN ''
                ELSE 'Z'
            END AS TIMESTAMPTZ) END
            FOR t IN [time_text, end_text, doc ->> '$.meta.lastUpdated']
        ] AS instants,
        instants[1] AS event_at,
        instants[2] AS end_at,
        instants[3] AS updated_at,
        timezone('UTC', event_at)::DATE AS day,
        if(resource_type = 'Patient', resource_id, split_part(patient_reference, '/', 2))
            AS patient_id,
        if(
            regexp_full_match(doc ->> '$.meta.versionId', '\d{1,18}'),
            try_cast(doc ->> '$.meta.versionId' AS BIGINT), 0
        ) AS stored_version,
        CASE WHEN json_type(doc, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.valueQuantity.value')::DOUBLE END AS value,
        doc ->> '$.valueQuantity.unit' AS unit,
        resource_type = 'Immunization'
            AND (code = '140' OR display ILIKE '%influenza%') IS TRUE AS is_influenza,
        (category = 'vital-signs') IS TRUE AS is_vital_sign,
        resource_type = 'Observation'
            AND (code IN ('2093-3', '2089-1', '2571-8')) IS TRUE AS is_cholesterol
    FROM written
),

-- The warehouse.
stored AS NOT MATERIALIZED (
    SELECT *, origin AS table_name FROM resources
    WHERE origin NOT IN ('export', 'feed', 'raw_location')
),
patients AS (
    SELECT *,
        doc ->> 'gender' AS gender,
        CASE WHEN event_at IS NOT NULL THEN left(time_text || '-01-01', 10)::DATE END AS birth_date,
        end_at AS deceased_at,
        (doc -> '$.name[0].family')::VARCHAR AS family_name,
        (doc -> '$.name[0].given[0]')::VARCHAR AS given_name
    FROM stored WHERE origin = 'raw_patient'
),
clinical_events AS (SELECT * FROM stored WHERE origin != 'raw_patient'),
immunizations AS (SELECT * FROM stored WHERE origin = 'raw_immunization'),
observations AS (SELECT * FROM stored WHERE origin = 'raw_observation'),
reports AS (SELECT * FROM stored WHERE origin = 'raw_diagnostic_report'),
locations AS (SELECT * FROM resources WHERE origin = 'raw_location'),

backed_reports AS (
    SELECT r.resource_id AS diagnostic_report_id, patient_id, day, r.event_at AS effective_at,
        r.code, r.resource, count(*) AS matching_observations,
        row_number() OVER (PARTITION BY patient_id ORDER BY r.event_at DESC, r.resource_id)
            AS recency
    FROM reports r JOIN observations o USING (patient_id, day)
    WHERE o.is_cholesterol
    GROUP BY 1, 2, 3, 4, 5, 6
),

ranked_vaccines AS (
    SELECT coalesce(display, code) AS vaccine_name, count(*) AS administrations,
        row_number() OVER (ORDER BY count(*) DESC, vaccine_name NULLS LAST)::INTEGER AS vaccine_rank
    FROM immunizations GROUP BY vaccine_name
),

-- The export.
lines AS (SELECT *, resource AS line FROM resources WHERE origin = 'export'),
judged_lines AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(resource_id, '') = '' THEN 'no_id'
            WHEN resource_type != 'Patient' AND patient_reference IS NULL THEN 'no_reference'
        END AS fault
    FROM lines JOIN clinical_types USING (resource_type)
),
classed_lines AS (
    SELECT *,
        min(line_id) FILTER (fault IS NULL) OVER (PARTITION BY resource_type, resource_id)
            AS first_good_line_id,
        coalesce(fault, if(line_id = first_good_line_id, 'accepted', 'duplicate')) AS outcome,
        outcome IN ('malformed', 'no_reference', 'duplicate') AS is_rejected
    FROM judged_lines
),
accepted AS (SELECT * FROM classed_lines WHERE outcome = 'accepted'),

-- Every object of the export, with the patient that answers taken straight from it go by.
exported AS (
    SELECT * REPLACE (
        nullif(
            if(resource_type = 'Patient', resource_id,
                regexp_extract(patient_reference, '(?s)/(.*)', 1)), ''
        ) AS patient_id
    )
    FROM judged_lines WHERE doc IS NOT NULL
),

-- The change feed.
messages AS (SELECT * FROM resources WHERE origin = 'feed'),
usable_messages AS (
    SELECT * FROM messages SEMI JOIN clinical_types USING (resource_type)
    WHERE change_type = 'delete' OR change_type = 'upsert' AND doc IS NOT NULL
        AND (resource_type = 'Patient' OR patient_reference IS NOT NULL)
),
winning_messages AS (
    SELECT * FROM usable_messages
    QUALIFY row_number() OVER (
        PARTITION BY resource_type, resource_id ORDER BY resource_version DESC, message_id DESC
    ) = 1
),
fed AS (SELECT * FROM winning_messages WHERE change_type = 'upsert'),
applied_messages AS (
    SELECT m.* FROM winning_messages m LEFT JOIN stored s USING (resource_type, resource_id)
    WHERE s.origin IS NULL OR m.resource_version > s.stored_version
),
stored_after_feed AS (
    SELECT * FROM stored ANTI JOIN applied_messages USING (resource_type, resource_id)
    UNION ALL BY NAME
    SELECT * FROM applied_messages WHERE change_type = 'upsert'
)
