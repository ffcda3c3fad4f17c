SELECT constructorid, name, nationality, url FROM constructors
