SELECT sid AS shipment_id, event_time, status, count(*) AS row_count,
       count(DISTINCT (shipment_id, event_time_text)) AS text_forms, count(DISTINCT landing_date) AS landing_days
FROM keyed GROUP BY sid, event_time, status HAVING count(*) >= 2
