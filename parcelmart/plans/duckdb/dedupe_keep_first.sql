SELECT shipment_id, event_time, hub_code, hub_city, delivery_partner, status, weight_kg, destination_pincode,
       landing_date, source_file, line_no
FROM kept
