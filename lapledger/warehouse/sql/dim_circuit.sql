SELECT circuitid AS circuit_id, name, location, country, lat, lng, alt FROM circuits
