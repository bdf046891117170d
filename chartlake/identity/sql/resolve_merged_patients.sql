WITH RECURSIVE links AS (
    SELECT p.patient_id, successor.patient_id AS successor_id
    FROM patients p
    LEFT JOIN raw_patient successor ON successor.patient_id = split_part(
        [l FOR l IN json_extract(doc, '$.link[*]') IF (l ->> 'type') = 'replaced-by'][1]
            ->> '$.other.reference', '/', 2
    )
),
resolved AS (
    SELECT patient_id, patient_id AS survivor_id, 0 AS hops FROM links WHERE successor_id IS NULL
    UNION ALL
    SELECT links.patient_id, survivor_id, hops + 1
    FROM links JOIN resolved ON resolved.patient_id = successor_id
),
pooled AS (
    SELECT survivor_id, count(resource_id) AS pooled_immunizations
    FROM resolved LEFT JOIN immunizations USING (patient_id)
    GROUP BY survivor_id
)
SELECT patient_id, survivor_id, hops, pooled_immunizations
FROM raw_patient LEFT JOIN resolved USING (patient_id) LEFT JOIN pooled USING (survivor_id)
