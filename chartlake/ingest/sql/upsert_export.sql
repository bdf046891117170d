WITH versions AS (
    SELECT table_name, s.stored_version AS old, a.stored_version AS new
    FROM stored s FULL JOIN accepted a USING (table_name, resource_id)
)
SELECT table_name,
    count(new) FILTER (old IS NULL) AS inserted,
    count(*) FILTER (new > old) AS updated,
    count(*) FILTER (new <= old) AS ignored,
    count(greatest(old, new)) AS rows_after,
    coalesce(sum(greatest(old, new)), 0)::BIGINT AS version_sum
FROM clinical_types LEFT JOIN versions USING (table_name)
GROUP BY table_name
