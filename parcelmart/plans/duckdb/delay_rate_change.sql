SELECT hub_id, date_key, delay_pct,
       CAST(delay_pct - lag(delay_pct) OVER (PARTITION BY hub_id ORDER BY date_key) AS DECIMAL(6,2)) AS delay_pct_change
FROM (SELECT hub_id, date_key,
             CAST(CAST((20000 * count(*) FILTER (WHERE is_delayed) + count(*)) // (2 * count(*)) AS DECIMAL(18,0))
                  * 0.01 AS DECIMAL(5,2)) AS delay_pct
      FROM fact GROUP BY hub_id, date_key)
ORDER BY hub_id, date_key
