SELECT t.table_name,
    count(line_id) AS lines_read,
    count(*) FILTER (outcome = 'blank') AS blank,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'no_id') AS no_id,
    count(*) FILTER (outcome = 'no_reference') AS no_reference,
    count(*) FILTER (outcome = 'duplicate') AS duplicate,
    count(*) FILTER (outcome = 'accepted') AS loaded
FROM clinical_types t LEFT JOIN classed_lines USING (resource_type)
GROUP BY t.table_name
