SELECT name, nationality, url FROM constructors
