-- Lexicon forms on two or more lines with two or more distinct weights.
WITH fields AS (
  SELECT line_no,
         string_split_regex(regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[ \t\n\x0B\f\r]+') AS f
  FROM lexicon_lines
  WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')
), forms AS (
  SELECT line_no, CAST(f[2] AS DECIMAL(18, 6)) AS weight,
         list_prepend(split_part(f[1], '|', 1), string_split(coalesce(f[3], ''), ',')) AS terms
  FROM fields
)
SELECT term, count(DISTINCT line_no) AS n_lines, count(DISTINCT weight) AS n_weights,
       arg_max(weight, line_no) AS final_weight
FROM forms, unnest(terms) AS u(term)
WHERE term <> ''
GROUP BY term
HAVING count(DISTINCT line_no) >= 2 AND count(DISTINCT weight) >= 2
