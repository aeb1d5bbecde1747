-- Long chart traces of fleet metrics and market prices, 2021-06-01 to 2022-05-31.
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
), prices AS (
    SELECT market,
           coalesce(CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE),
                    CAST(try_strptime(trim(date), '%Y/%m/%d') AS DATE)) AS date,
           adjusted_price, returns
    FROM price_quotes
), price_versions AS (
    SELECT DISTINCT market, date, adjusted_price, returns FROM prices WHERE date IS NOT NULL
), price_clean AS (
    SELECT v.* FROM price_versions v
    JOIN (SELECT market, date FROM price_versions GROUP BY market, date HAVING count(*) = 1) k
      ON v.market = k.market AND v.date = k.date
), traces AS (
    SELECT fleet AS series, date, 'avg_speed' AS metric, CAST(avg_speed AS DOUBLE) AS value FROM clean
    UNION ALL SELECT fleet, date, 'slow_count', CAST(slow_count AS DOUBLE) FROM clean
    UNION ALL SELECT fleet, date, 'fast_count', CAST(fast_count AS DOUBLE) FROM clean
    UNION ALL SELECT market, date, 'adjusted_price', adjusted_price FROM price_clean
)
SELECT series, date, metric, value FROM traces
WHERE value IS NOT NULL AND date BETWEEN DATE '2021-06-01' AND DATE '2022-05-31'
