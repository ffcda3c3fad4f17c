SELECT raceid AS race_id, constructorid AS constructor_id, points, position, wins FROM constructor_standings
