SELECT hub_city, delayed_count, total_events,
       CAST(CAST((20000 * delayed_count + total_events) // (2 * total_events) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(5,2)) AS delay_pct
FROM (SELECT h.hub_city, CAST(count(*) FILTER (WHERE f.is_delayed) AS BIGINT) AS delayed_count,
             count(*) AS total_events
      FROM fact f JOIN dim_hub h ON f.hub_id = h.hub_id GROUP BY h.hub_city)
ORDER BY delay_pct DESC, hub_city
LIMIT 5
