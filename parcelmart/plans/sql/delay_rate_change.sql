-- Delayed share per hub and date, and its change since the hub's previous date with events.
-- Percentages are rounded half up from whole numbers: (20000 d + n) div 2n hundredths.
WITH per_hub AS (
    SELECT hub_id, date_key, count_if(is_delayed) AS late, count(*) AS events
    FROM fact_shipment_events
    GROUP BY hub_id, date_key
), shares AS (
    SELECT hub_id, date_key, CAST((20000 * late + events) DIV (2 * events) * 0.01BD AS DECIMAL(5, 2)) AS delay_pct
    FROM per_hub
)
SELECT *, delay_pct - lag(delay_pct) OVER (PARTITION BY hub_id ORDER BY date_key) AS delay_pct_change
FROM shares
ORDER BY hub_id, date_key
