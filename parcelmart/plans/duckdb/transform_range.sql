SELECT shipment_id, event_time, hub_code, hub_city, delivery_partner, status, weight_kg, destination_pincode,
       event_date, event_hour, is_delayed, landing_date
FROM keyed
