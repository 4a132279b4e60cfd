SELECT CAST(NULL AS BIGINT) AS event_id, 'hub_id' AS column_name, CAST(f.hub_id AS VARCHAR) AS value
FROM fact f WHERE f.hub_id IS NOT NULL AND f.hub_id NOT IN (SELECT hub_id FROM dim_hub)
