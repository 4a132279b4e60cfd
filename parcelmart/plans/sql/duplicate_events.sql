-- Fact keys stored more than once.
SELECT shipment_id, event_time, status, COUNT(*) AS count
FROM fact_shipment_events
GROUP BY shipment_id, event_time, status
HAVING COUNT(*) > 1
