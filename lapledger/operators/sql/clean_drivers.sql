SELECT driverid, forename, surname, dob, nationality, url FROM drivers
