-- DuckDB restatement of the pipeline: raw rows -> processed rows -> star.
-- Shared by the check statements; each appends its own final SELECT.
WITH
tagged AS (
    SELECT *,
           concat_ws(',',
               CASE WHEN shipment_id IS NULL THEN 'missing_shipment_id' END,
               CASE WHEN weight_kg <= 0 THEN 'invalid_weight' END,
               CASE WHEN hub_code IS NULL THEN 'missing_hub_code' END) AS quarantine_reason
    FROM scan_events
),
valid AS (
    SELECT * EXCLUDE (quarantine_reason) FROM tagged WHERE quarantine_reason = ''
),
kept AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY landing_date, shipment_id, event_time, status
                               ORDER BY source_file, line_no) = 1
),
parsed AS (
    SELECT *,
           regexp_extract(event_time, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$', 1) AS _off,
           regexp_replace(event_time, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS _local
    FROM kept
),
processed AS (
    SELECT shipment_id, event_time AS event_time_text, hub_code, hub_city, delivery_partner, status, weight_kg,
           destination_pincode, landing_date, source_file, line_no,
           CAST(_local AS TIMESTAMP)
             - to_minutes(CAST(
                 (CASE WHEN _off LIKE '-%' THEN -1 ELSE 1 END)
                 * ((CASE WHEN length(regexp_replace(_off, '[^0-9]', '', 'g')) >= 2
                          THEN CAST(substr(regexp_replace(_off, '[^0-9]', '', 'g'), 1, 2) AS INTEGER) ELSE 0 END) * 60
                    + (CASE WHEN length(regexp_replace(_off, '[^0-9]', '', 'g')) = 4
                          THEN CAST(substr(regexp_replace(_off, '[^0-9]', '', 'g'), 3, 2) AS INTEGER) ELSE 0 END))
               AS BIGINT)) AS event_time
    FROM parsed
),
enriched AS (
    SELECT *, CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS INTEGER) AS event_hour,
           coalesce(status = 'DELAYED', false) AS is_delayed,
           lower(replace(replace(replace(shipment_id, '{', ''), '}', ''), '-', '')) AS _digits
    FROM processed
),
keyed AS (
    SELECT *, substr(_digits, 1, 8) || '-' || substr(_digits, 9, 4) || '-' || substr(_digits, 13, 4) || '-'
              || substr(_digits, 17, 4) || '-' || substr(_digits, 21, 12) AS sid
    FROM enriched
),
hub_days AS (
    SELECT hub_code, landing_date, max(hub_city) AS hub_city FROM keyed GROUP BY hub_code, landing_date
),
hub_in AS (
    SELECT hub_code, min(landing_date) AS first_day, arg_max_null(hub_city, landing_date) AS hub_city
    FROM hub_days GROUP BY hub_code
),
dim_hub AS (
    SELECT CAST(s.hub_id AS INTEGER) AS hub_id, s.hub_code,
           CASE WHEN i.hub_code IS NOT NULL THEN i.hub_city ELSE s.hub_city END AS hub_city, s.region,
           s.valid_from, s.valid_to, s.is_current
    FROM warehouse_hubs s LEFT JOIN hub_in i ON s.hub_code = i.hub_code
    UNION ALL
    SELECT CAST((SELECT max(hub_id) FROM warehouse_hubs) + row_number() OVER (ORDER BY i.first_day, i.hub_code) AS INTEGER),
           i.hub_code, i.hub_city, CAST(NULL AS VARCHAR), i.first_day, CAST(NULL AS DATE), true
    FROM hub_in i WHERE i.hub_code NOT IN (SELECT hub_code FROM warehouse_hubs)
),
partner_in AS (
    SELECT delivery_partner AS partner_name, min(landing_date) AS first_day FROM keyed GROUP BY delivery_partner
),
dim_partner AS (
    SELECT CAST(partner_id AS INTEGER) AS partner_id, partner_name FROM warehouse_partners
    UNION ALL
    SELECT CAST((SELECT max(partner_id) FROM warehouse_partners)
                + row_number() OVER (ORDER BY first_day, partner_name) AS INTEGER), partner_name
    FROM partner_in WHERE partner_name NOT IN (SELECT partner_name FROM warehouse_partners)
),
dim_date AS (
    SELECT d AS date_key, CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month,
           CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS is_weekend
    FROM (SELECT DISTINCT event_date AS d FROM keyed)
),
projected AS (
    SELECT k.sid AS shipment_id, h.hub_id, p.partner_id, k.event_date AS date_key, k.event_time, k.status,
           CAST(CAST(k.weight_kg AS VARCHAR) AS DECIMAL(6,2)) AS weight_kg, k.destination_pincode, k.is_delayed,
           k.landing_date, k.source_file, k.line_no
    FROM keyed k JOIN dim_hub h ON k.hub_code = h.hub_code JOIN dim_partner p ON k.delivery_partner = p.partner_name
),
fact AS (
    SELECT * EXCLUDE (landing_date, source_file, line_no) FROM projected
    QUALIFY row_number() OVER (PARTITION BY shipment_id, event_time, status
                               ORDER BY landing_date, source_file, line_no) = 1
)
