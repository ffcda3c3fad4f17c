-- uses: days
SELECT r.* REPLACE (d.value AS date) FROM races r LEFT JOIN days d ON d.text = r.date
