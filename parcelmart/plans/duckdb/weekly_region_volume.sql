SELECT d.year, d.week_of_year, r.region, count(*) AS events,
       CAST(count(*) FILTER (WHERE f.is_delayed) AS BIGINT) AS delayed,
       CAST(count(*) FILTER (WHERE d.is_weekend) AS BIGINT) AS weekend_events,
       CAST(CAST((20000 * count(*) FILTER (WHERE f.is_delayed) + count(*)) // (2 * count(*)) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(5,2)) AS delay_pct
FROM fact f
JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN (SELECT h.hub_id, m.region FROM dim_hub h
           LEFT JOIN (SELECT trim(hub_code) AS code, region FROM hub_master
                      QUALIFY row_number() OVER (PARTITION BY trim(hub_code)
                                                 ORDER BY hub_code <> trim(hub_code), hub_code) = 1) m
             ON h.hub_code = m.code) r ON f.hub_id = r.hub_id
GROUP BY d.year, d.week_of_year, r.region
