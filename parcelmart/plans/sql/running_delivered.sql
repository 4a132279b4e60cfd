-- Deliveries per hub and date, and their total so far.
WITH per_hub AS (
    SELECT hub_id, date_key, count_if(status = 'DELIVERED') AS delivered_today
    FROM fact_shipment_events
    GROUP BY hub_id, date_key
)
SELECT *, sum(delivered_today) OVER (PARTITION BY hub_id ORDER BY date_key) AS running_delivered
FROM per_hub
ORDER BY hub_id, date_key
