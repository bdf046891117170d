WITH allergies AS (
    SELECT *, doc -> '$.reaction[*]' AS reactions FROM lines
    WHERE resource_type = 'AllergyIntolerance'
        AND resource_id != '' AND patient_reference IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY resource_id)
),
reactions AS (
    SELECT resource_id, generate_subscripts(reactions, 1) AS reaction_index,
        unnest(reactions) -> '$.manifestation[*]' AS signs
    FROM allergies
),
signs AS (
    SELECT resource_id, reaction_index, generate_subscripts(signs, 1) AS manifestation_index,
        unnest(signs) ->> '$.coding[0].code' AS manifestation_code
    FROM reactions
)
SELECT resource_id AS allergy_id,
    coalesce(reaction_index, 0)::INTEGER AS reaction_index,
    coalesce(manifestation_index, 0)::INTEGER AS manifestation_index,
    patient_id, code AS substance_code,
    doc ->> '$.clinicalStatus.coding[0].code' AS clinical_status,
    doc ->> 'criticality' AS criticality, event_at AS recorded_at, manifestation_code
FROM allergies LEFT JOIN signs USING (resource_id)
