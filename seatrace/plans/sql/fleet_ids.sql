-- Distinct (list, vessel id) pairs from lines that, trimmed, are digits fitting a bigint.
WITH lines AS (
    SELECT list_name, regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS v
    FROM fleet_lists
)
SELECT DISTINCT list_name, TRY_CAST(v AS BIGINT) AS mmsi
FROM lines WHERE regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
