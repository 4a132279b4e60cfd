SELECT 'dim_hub' AS table_name, c AS column_name, r AS rule, CAST(n AS BIGINT) AS violations
FROM (SELECT count(*) FILTER (WHERE hub_id IS NULL) AS a, count(*) FILTER (WHERE hub_code IS NULL) AS b,
             count(*) FILTER (WHERE hub_city IS NULL) AS c1, count(*) FILTER (WHERE length(hub_code) > 20) AS d,
             count(*) FILTER (WHERE length(hub_city) > 100) AS e, count(*) FILTER (WHERE length(region) > 50) AS f
      FROM dim_hub)
CROSS JOIN LATERAL (VALUES ('hub_id', 'not_null', a), ('hub_code', 'not_null', b), ('hub_city', 'not_null', c1),
                           ('hub_code', 'max_length', d), ('hub_city', 'max_length', e), ('region', 'max_length', f)) v(c, r, n)
UNION ALL
SELECT 'dim_partner', c, r, CAST(n AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE partner_id IS NULL) AS a, count(*) FILTER (WHERE partner_name IS NULL) AS b,
             count(*) FILTER (WHERE length(partner_name) > 100) AS d
      FROM dim_partner)
CROSS JOIN LATERAL (VALUES ('partner_id', 'not_null', a), ('partner_name', 'not_null', b),
                           ('partner_name', 'max_length', d)) v(c, r, n)
UNION ALL
SELECT 'dim_date', c, 'not_null', CAST(n AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE date_key IS NULL) AS a, count(*) FILTER (WHERE week_of_year IS NULL) AS b,
             count(*) FILTER (WHERE month IS NULL) AS m, count(*) FILTER (WHERE year IS NULL) AS y,
             count(*) FILTER (WHERE is_weekend IS NULL) AS w
      FROM dim_date)
CROSS JOIN LATERAL (VALUES ('date_key', a), ('week_of_year', b), ('month', m), ('year', y), ('is_weekend', w)) v(c, n)
UNION ALL
SELECT 'fact_shipment_events', c, r, CAST(n AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE shipment_id IS NULL) AS a, count(*) FILTER (WHERE event_time IS NULL) AS b,
             count(*) FILTER (WHERE status IS NULL) AS s, count(*) FILTER (WHERE length(status) > 30) AS d,
             count(*) FILTER (WHERE length(destination_pincode) > 10) AS e,
             count(*) FILTER (WHERE shipment_id IS NOT NULL AND NOT regexp_full_match(lower(shipment_id),
                 '\{([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9a-f]{32})\}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9a-f]{32}')) AS u,
             count(*) FILTER (WHERE weight_kg IS NOT NULL
                              AND TRY_CAST(CAST(weight_kg AS VARCHAR) AS DECIMAL(6,2)) IS NULL) AS w
      FROM keyed)
CROSS JOIN LATERAL (VALUES ('shipment_id', 'not_null', a), ('event_time', 'not_null', b), ('status', 'not_null', s),
                           ('status', 'max_length', d), ('destination_pincode', 'max_length', e),
                           ('shipment_id', 'uuid', u), ('weight_kg', 'decimal', w)) v(c, r, n)
