SELECT forename, surname, nationality, url FROM drivers
