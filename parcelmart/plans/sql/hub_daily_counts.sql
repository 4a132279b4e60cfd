-- Loaded events per hub city and event date.
WITH per_hub AS (
    SELECT hub_id, date_key, count(*) AS events
    FROM fact_shipment_events
    GROUP BY hub_id, date_key
)
SELECT hub_city, date_key, sum(events) AS event_count
FROM per_hub
JOIN dim_hub USING (hub_id)
JOIN dim_date USING (date_key)
GROUP BY hub_city, date_key
ORDER BY date_key, hub_city
