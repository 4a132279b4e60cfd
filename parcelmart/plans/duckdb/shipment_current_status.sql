SELECT l.shipment_id, l.event_time, l.status, h.hub_code, h.hub_city, p.partner_name
FROM (SELECT * FROM fact QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_time DESC, status DESC) = 1) l
LEFT JOIN dim_hub h ON l.hub_id = h.hub_id
LEFT JOIN dim_partner p ON l.partner_id = p.partner_id
