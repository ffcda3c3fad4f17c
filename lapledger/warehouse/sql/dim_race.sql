SELECT raceid AS race_id, name, round, url FROM races
