FROM aircraft_master
SELECT * REPLACE (
    upper(trim(aircraft_id, ' ')) AS aircraft_id,
    trim(tail_number, ' ') AS tail_number,
    trim(aircraft_type, ' ') AS aircraft_type,
    trim(fleet_group, ' ') AS fleet_group,
    upper(trim(maintenance_status, ' ')) AS maintenance_status,
    upper(trim(base_airport, ' ')) AS base_airport)
WHERE COLUMNS(['aircraft_id', 'maintenance_status']) IS NOT NULL AND manufacture_year < 2026
