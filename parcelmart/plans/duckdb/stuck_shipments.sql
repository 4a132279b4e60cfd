SELECT shipment_id, last_event_time, last_status, last_hub_id,
       CAST(epoch_us((SELECT max(event_time) FROM fact)) - epoch_us(last_event_time) AS DOUBLE) / 3600000000.0 AS hours_idle
FROM (SELECT shipment_id, event_time AS last_event_time, status AS last_status, hub_id AS last_hub_id,
             bool_or(status IN ('DELIVERED', 'RETURNED_TO_ORIGIN')) OVER (PARTITION BY shipment_id) AS done
      FROM fact
      QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_time DESC, status DESC) = 1)
WHERE NOT done AND last_event_time < (SELECT max(event_time) FROM fact) - INTERVAL 72 HOUR
