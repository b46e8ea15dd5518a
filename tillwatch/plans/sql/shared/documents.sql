-- Adds `document`: the text in `data` if it is one strict JSON object. DuckDB's own parser also
-- lets NaN, Infinity and trailing commas pass, so those are looked for outside the strings.
SELECT *,
    CASE WHEN json_valid(data)
        AND regexp_matches(data, '^[ \t\r\n]*\{')
        AND NOT regexp_matches(
            regexp_replace(data, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
        )
    THEN data END AS document
FROM $rows
