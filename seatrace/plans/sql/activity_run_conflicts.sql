-- Fleet-days reported by at least two runs, and whether their rows differ.
WITH parsed AS (
    SELECT run_id, fleet, market,
           coalesce(CAST(try_strptime(trim(date), '%Y/%m/%d') AS DATE),
                    CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE)) AS date,
           avg_speed, slow_count, fast_count
    FROM fleet_activity
)
SELECT fleet, date, count(DISTINCT run_id) AS n_runs, count(*) AS n_rows,
       count(DISTINCT struct_pack(m := market, a := avg_speed, s := slow_count,
                                  f := fast_count)) > 1 AS differs
FROM parsed WHERE date IS NOT NULL
GROUP BY fleet, date HAVING count(DISTINCT run_id) >= 2
