SELECT column_name, normalized, list_sort(list(v)) AS spellings, CAST(sum(n) AS BIGINT) AS rows
FROM (
    SELECT 'hub_code' AS column_name, hub_code AS v,
           lower(regexp_replace(hub_code, '^\s+|\s+$', '', 'g')) AS normalized, count(*) AS n
    FROM scan_events WHERE hub_code IS NOT NULL GROUP BY hub_code
    UNION ALL
    SELECT 'delivery_partner', delivery_partner,
           lower(regexp_replace(delivery_partner, '^\s+|\s+$', '', 'g')), count(*)
    FROM scan_events WHERE delivery_partner IS NOT NULL GROUP BY delivery_partner
)
GROUP BY column_name, normalized HAVING count(*) > 1
