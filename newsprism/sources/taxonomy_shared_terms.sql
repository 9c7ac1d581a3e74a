-- Taxonomy terms in two or more departments.
WITH pairs AS (
  SELECT DISTINCT d.key AS department, json_extract_string(t.value, '$') AS term
  FROM taxonomy_json, json_each(body) AS d, json_each(d.value) AS t
)
SELECT term, list_sort(list(department)) AS departments, count(*) AS n_departments
FROM pairs
WHERE term IS NOT NULL
GROUP BY term
HAVING count(*) >= 2
