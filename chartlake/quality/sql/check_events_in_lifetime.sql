WITH distances AS (
    SELECT e.table_name, e.resource_id, patient_id,
        birth_date - e.day AS early, e.day - timezone('UTC', deceased_at)::DATE AS late
    FROM clinical_events e JOIN patients USING (patient_id)
)
SELECT table_name, resource_id, patient_id,
    if(early > 0, 'before_birth', 'after_death') AS problem,
    if(early > 0, early, late)::INTEGER AS days_outside
FROM distances WHERE early > 0 OR late > 0
