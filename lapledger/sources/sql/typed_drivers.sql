-- uses: days
SELECT r.* REPLACE (d.value AS dob) FROM drivers r LEFT JOIN days d ON d.text = r.dob
