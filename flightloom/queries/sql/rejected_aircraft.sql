FROM aircraft_master
WHERE aircraft_id || maintenance_status IS NULL OR manufacture_year >= 2026
