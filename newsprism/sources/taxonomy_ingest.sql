-- Distinct (department, term) pairs of the taxonomy documents.
SELECT DISTINCT d.key AS department, json_extract_string(t.value, '$') AS term
FROM taxonomy_json, json_each(body) AS d, json_each(d.value) AS t
WHERE json_extract_string(t.value, '$') IS NOT NULL
