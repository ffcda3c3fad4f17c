-- uses: typed_races
SELECT DISTINCT strftime(date, '%Y%m%d')::INTEGER AS date_id, date AS full_date, year,
    month(date)::INTEGER AS month, day(date)::INTEGER AS day, quarter(date)::INTEGER AS quarter, year AS season
FROM typed_races
