FROM gate_allocations
SELECT * REPLACE (upper(airport_code) AS airport_code)
WHERE gate_allocation_id IS NOT NULL AND flight_id LIKE 'FL%'
  AND allocation_status IN ('ALLOCATED', 'CHANGED')
