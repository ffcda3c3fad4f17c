SELECT constructorresultsid, raceid, constructorid, points FROM constructor_results
