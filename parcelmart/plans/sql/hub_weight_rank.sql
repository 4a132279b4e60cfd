-- Rank of every fact by weight within its hub, heaviest and missing weights first.
-- Counts per hub and weight are ranked instead of facts, as one hub can hold most of them.
WITH weights AS (
    SELECT hub_id, weight_kg, COUNT(*) AS facts
    FROM fact_shipment_events
    GROUP BY hub_id, weight_kg
),
ranks AS (
    SELECT hub_id, weight_kg,
           CAST(1 + COALESCE(SUM(facts) OVER (PARTITION BY hub_id ORDER BY weight_kg DESC NULLS FIRST
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INT) AS weight_rank
    FROM weights
)
SELECT f.shipment_id, f.hub_id, f.weight_kg, r.weight_rank
FROM fact_shipment_events f
JOIN ranks r ON f.hub_id <=> r.hub_id AND f.weight_kg <=> r.weight_kg
