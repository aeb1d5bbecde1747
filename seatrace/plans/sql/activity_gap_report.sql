-- Stretches of missing days between consecutive dates of each fleet's series.
WITH parsed AS (
    SELECT run_id, fleet, market,
           coalesce(CAST(try_strptime(trim(date), '%Y/%m/%d') AS DATE),
                    CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE)) AS date,
           avg_speed, slow_count, fast_count
    FROM fleet_activity
), dated AS (
    SELECT * FROM parsed WHERE date IS NOT NULL
), latest AS (
    SELECT fleet, date, max(run_id) AS run_id FROM dated GROUP BY fleet, date
), versions AS (
    SELECT DISTINCT d.fleet, d.date, d.run_id, d.market, d.avg_speed, d.slow_count, d.fast_count
    FROM dated d JOIN latest l ON d.fleet = l.fleet AND d.date = l.date AND d.run_id = l.run_id
), clean AS (
    SELECT v.* FROM versions v
    JOIN (SELECT fleet, date FROM versions GROUP BY fleet, date HAVING count(*) = 1) k
      ON v.fleet = k.fleet AND v.date = k.date
), steps AS (
    SELECT fleet, date, lag(date) OVER (PARTITION BY fleet ORDER BY date) AS prev FROM clean
)
SELECT fleet, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS missing_days
FROM steps WHERE date - prev > 1
