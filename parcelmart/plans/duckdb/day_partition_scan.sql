SELECT shipment_id, event_time, hub_code, hub_city, delivery_partner, status, weight_kg, destination_pincode,
       landing_date, row_number() OVER (ORDER BY source_file, line_no) AS arrival_rank
FROM scan_events
WHERE landing_date = (SELECT min(landing_date) FROM scan_events)
