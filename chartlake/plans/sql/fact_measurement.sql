SELECT resource_id AS observation_id, (place - 1)::INTEGER AS component_index, patient_id, category,
    if(place = 1, code, holder ->> '$.code.coding[0].code') AS code,
    event_at AS effective_at,
    (holder ->> '$.valueQuantity.value')::DOUBLE AS value,
    holder ->> '$.valueQuantity.unit' AS unit
FROM observations,
    unnest([doc] || (doc -> '$.component[*]')) WITH ORDINALITY AS holders (holder, place)
WHERE json_type(holder, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
