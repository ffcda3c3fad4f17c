SELECT constructorid AS constructor_id, name, nationality FROM constructors
