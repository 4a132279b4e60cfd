SELECT hub_id, count(*) AS visits, avg(h) AS avg_dwell_hours, max(h) AS max_dwell_hours
FROM (SELECT hub_id, status,
             CAST(epoch_us(lead(event_time) OVER w) - epoch_us(event_time) AS DOUBLE) / 3600000000.0 AS h
      FROM fact WINDOW w AS (PARTITION BY shipment_id ORDER BY event_time, status))
WHERE status = 'AT_HUB' AND h IS NOT NULL
GROUP BY hub_id
