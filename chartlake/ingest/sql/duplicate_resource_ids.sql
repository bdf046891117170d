SELECT resource_type, resource_id,
    count(*) AS occurrences,
    count(DISTINCT file_name) AS files,
    count(DISTINCT regexp_replace(doc, '(\d)\.0([],}])', '\1\2', 'g')) AS distinct_payloads,
    min(line_id) AS first_line_id,
    max(line_id) AS last_line_id
FROM exported WHERE resource_id != ''
GROUP BY resource_type, resource_id
HAVING count(*) > 1
