SELECT landing_date, shipment_id, event_time, status, count(*) AS count
FROM valid GROUP BY landing_date, shipment_id, event_time, status HAVING count(*) > 1
