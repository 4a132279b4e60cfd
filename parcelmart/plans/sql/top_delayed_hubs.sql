-- The five cities with the highest share of delayed events.
-- Percentages are rounded half up from whole numbers: (20000 d + n) div 2n hundredths.
WITH per_hub AS (
    SELECT hub_id, count_if(is_delayed) AS late, count(*) AS events
    FROM fact_shipment_events
    GROUP BY hub_id
), per_city AS (
    SELECT hub_city, sum(late) AS delayed_count, sum(events) AS total_events
    FROM per_hub
    JOIN dim_hub USING (hub_id)
    GROUP BY hub_city
)
SELECT
    *,
    CAST((20000 * delayed_count + total_events) DIV (2 * total_events) * 0.01BD AS DECIMAL(5, 2)) AS delay_pct
FROM per_city
ORDER BY delay_pct DESC, hub_city
LIMIT 5
