-- Type, rows and filled rows of every column of the star.
SELECT 'dim_hub' AS table_name, inline(array(
    ('hub_id', typeof(max(hub_id)), count(*), count(hub_id)),
    ('hub_code', typeof(max(hub_code)), count(*), count(hub_code)),
    ('hub_city', typeof(max(hub_city)), count(*), count(hub_city)),
    ('region', typeof(max(region)), count(*), count(region)),
    ('valid_from', typeof(max(valid_from)), count(*), count(valid_from)),
    ('valid_to', typeof(max(valid_to)), count(*), count(valid_to)),
    ('is_current', typeof(max(is_current)), count(*), count(is_current))
)) AS (column_name, data_type, table_rows, filled)
FROM dim_hub;

SELECT 'dim_partner' AS table_name, inline(array(
    ('partner_id', typeof(max(partner_id)), count(*), count(partner_id)),
    ('partner_name', typeof(max(partner_name)), count(*), count(partner_name))
)) AS (column_name, data_type, table_rows, filled)
FROM dim_partner;

SELECT 'dim_date' AS table_name, inline(array(
    ('date_key', typeof(max(date_key)), count(*), count(date_key)),
    ('week_of_year', typeof(max(week_of_year)), count(*), count(week_of_year)),
    ('month', typeof(max(month)), count(*), count(month)),
    ('year', typeof(max(year)), count(*), count(year)),
    ('is_weekend', typeof(max(is_weekend)), count(*), count(is_weekend))
)) AS (column_name, data_type, table_rows, filled)
FROM dim_date;

SELECT 'fact_shipment_events' AS table_name, inline(array(
    ('event_id', typeof(max(event_id)), count(*), count(event_id)),
    ('shipment_id', typeof(max(shipment_id)), count(*), count(shipment_id)),
    ('hub_id', typeof(max(hub_id)), count(*), count(hub_id)),
    ('partner_id', typeof(max(partner_id)), count(*), count(partner_id)),
    ('date_key', typeof(max(date_key)), count(*), count(date_key)),
    ('event_time', typeof(max(event_time)), count(*), count(event_time)),
    ('status', typeof(max(status)), count(*), count(status)),
    ('weight_kg', typeof(max(weight_kg)), count(*), count(weight_kg)),
    ('destination_pincode', typeof(max(destination_pincode)), count(*), count(destination_pincode)),
    ('is_delayed', typeof(max(is_delayed)), count(*), count(is_delayed))
)) AS (column_name, data_type, table_rows, filled)
FROM fact_shipment_events;
