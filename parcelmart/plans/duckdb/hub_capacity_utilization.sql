SELECT h.hub_code, f.date_key, count(*) AS events, CAST(m.daily_capacity AS INTEGER) AS daily_capacity,
       CAST(CAST((20000 * count(*) + m.daily_capacity) // (2 * m.daily_capacity) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(12,2)) AS utilization_pct,
       count(*) > m.daily_capacity AS over_capacity
FROM fact f
JOIN dim_hub h ON f.hub_id = h.hub_id
JOIN (SELECT trim(hub_code) AS code, daily_capacity FROM hub_master
      QUALIFY row_number() OVER (PARTITION BY trim(hub_code) ORDER BY hub_code <> trim(hub_code), hub_code) = 1) m
  ON h.hub_code = m.code
WHERE m.daily_capacity IS NOT NULL
GROUP BY h.hub_code, f.date_key, m.daily_capacity
