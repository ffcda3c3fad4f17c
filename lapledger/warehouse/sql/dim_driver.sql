-- uses: typed_drivers
SELECT driverid AS driver_id, coalesce(forename, '') || ' ' || coalesce(surname, '') AS full_name, dob, nationality
FROM typed_drivers
