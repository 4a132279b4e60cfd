SELECT shipment_id, event_time, status, count(*) AS count
FROM fact GROUP BY shipment_id, event_time, status HAVING count(*) > 1
