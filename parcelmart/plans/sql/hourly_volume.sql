-- Facts per UTC hour of day.
SELECT CAST(EXTRACT(HOUR FROM event_time) AS INT) AS hour_of_day, COUNT(*) AS event_count
FROM fact_shipment_events
GROUP BY 1
ORDER BY hour_of_day
