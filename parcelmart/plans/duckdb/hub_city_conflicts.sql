SELECT landing_date, hub_code, list_sort(list(DISTINCT hub_city)) AS cities, count(*) AS rows
FROM keyed GROUP BY landing_date, hub_code HAVING count(DISTINCT hub_city) > 1
