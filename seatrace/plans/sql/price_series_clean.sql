-- One typed row per market-day: repeats once, restated quotes left out.
WITH prices AS (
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
)
SELECT market, date, adjusted_price, returns FROM price_clean
