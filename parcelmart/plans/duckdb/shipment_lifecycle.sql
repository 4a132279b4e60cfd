SELECT shipment_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS events,
       count(DISTINCT hub_id) AS hubs, CAST(count(*) FILTER (WHERE is_delayed) AS BIGINT) AS delayed_events,
       min(event_time) FILTER (WHERE status = 'PICKED_UP') AS picked_up_at,
       min(event_time) FILTER (WHERE status = 'DELIVERED') AS delivered_at,
       arg_max(status, (event_time, status)) AS last_status,
       CAST(epoch_us(min(event_time) FILTER (WHERE status = 'DELIVERED'))
            - epoch_us(min(event_time) FILTER (WHERE status = 'PICKED_UP')) AS DOUBLE) / 3600000000.0 AS transit_hours
FROM fact GROUP BY shipment_id
