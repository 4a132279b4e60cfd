SELECT shipment_id, hub_id, weight_kg,
       CAST(rank() OVER (PARTITION BY hub_id ORDER BY weight_kg DESC NULLS FIRST) AS INTEGER) AS weight_rank
FROM fact
