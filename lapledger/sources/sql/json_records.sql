SELECT driverid, CAST(to_json(struct_pack(forename, surname, nationality, url)) AS VARCHAR) AS record
FROM drivers
