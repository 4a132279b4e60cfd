SELECT hub_id AS from_hub_id, next_hub AS to_hub_id, count(*) AS movements, count(DISTINCT shipment_id) AS shipments,
       avg(CAST(epoch_us(next_time) - epoch_us(event_time) AS DOUBLE) / 3600000000.0) AS avg_hours
FROM (SELECT shipment_id, hub_id, event_time,
             lead(hub_id) OVER w AS next_hub, lead(event_time) OVER w AS next_time
      FROM fact WINDOW w AS (PARTITION BY shipment_id ORDER BY event_time, status))
WHERE hub_id IS NOT NULL AND next_hub IS NOT NULL AND hub_id <> next_hub
GROUP BY hub_id, next_hub
