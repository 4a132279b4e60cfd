SELECT delivery_partner, CAST(date_trunc('month', landing_date) AS DATE) AS landing_month, count(*) AS rows,
       CAST(count(*) FILTER (WHERE datediff('day', event_date, landing_date) >= 2) AS BIGINT) AS late_rows,
       CAST(CAST((20000 * count(*) FILTER (WHERE datediff('day', event_date, landing_date) >= 2) + count(*))
                 // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS late_pct
FROM keyed
GROUP BY ALL
