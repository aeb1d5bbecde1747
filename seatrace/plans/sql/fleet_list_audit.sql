-- Per id list: lines, id lines, distinct and repeated ids, other lines.
WITH lines AS (
    SELECT list_name, regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS v
    FROM fleet_lists
), typed AS (
    SELECT list_name,
           CASE WHEN regexp_full_match(v, '[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS mmsi
    FROM lines
)
SELECT list_name, count(*) AS lines, count(mmsi) AS id_lines,
       count(DISTINCT mmsi) AS distinct_ids, count(mmsi) - count(DISTINCT mmsi) AS repeated_ids,
       count(*) - count(mmsi) AS other_lines
FROM typed GROUP BY list_name
