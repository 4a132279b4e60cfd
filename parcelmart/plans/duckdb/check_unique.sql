SELECT 'fact_shipment_events' AS table_name, 'shipment_id,event_time,status' AS key_name,
       shipment_id || '|' || strftime(event_time, '%Y-%m-%d %H:%M:%S.%f') || '|' || status AS key_value,
       count(*) AS count
FROM fact GROUP BY shipment_id, event_time, status HAVING count(*) > 1
