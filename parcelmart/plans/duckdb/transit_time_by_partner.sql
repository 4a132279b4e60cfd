SELECT p.partner_name, CAST(date_trunc('month', l.delivered_at) AS DATE) AS delivery_month, count(*) AS shipments,
       avg(l.transit_hours) AS avg_hours, median(l.transit_hours) AS median_hours, max(l.transit_hours) AS max_hours
FROM (SELECT shipment_id,
             min(event_time) FILTER (WHERE status = 'DELIVERED') AS delivered_at,
             CAST(epoch_us(min(event_time) FILTER (WHERE status = 'DELIVERED'))
                  - epoch_us(min(event_time) FILTER (WHERE status = 'PICKED_UP')) AS DOUBLE) / 3600000000.0 AS transit_hours,
             arg_min(partner_id, (event_time, partner_id)) FILTER (WHERE status = 'DELIVERED') AS partner_id
      FROM fact GROUP BY shipment_id) l
JOIN dim_partner p ON l.partner_id = p.partner_id
WHERE l.transit_hours >= 0
GROUP BY ALL
