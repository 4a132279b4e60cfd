SELECT shipment_id, hub_id, partner_id, date_key, event_time, status, weight_kg, destination_pincode, is_delayed
FROM projected
