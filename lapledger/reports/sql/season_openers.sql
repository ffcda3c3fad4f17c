SELECT year, url FROM races WHERE round = 1
