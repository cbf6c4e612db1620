FROM gate_allocations
WHERE gate_allocation_id || flight_id IS NULL OR flight_id NOT LIKE 'FL%'
   OR allocation_status NOT IN ('ALLOCATED', 'CHANGED')
