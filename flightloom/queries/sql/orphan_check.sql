FROM {{fact_disruption_event}} ANTI JOIN {{operations}} USING (flight_id)
