SELECT name FROM constructors
