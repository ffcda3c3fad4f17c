SELECT name, country, lat, lng, url FROM circuits
