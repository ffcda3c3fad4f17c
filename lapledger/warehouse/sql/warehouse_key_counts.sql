-- uses: dim_date, dim_race, dim_circuit, dim_driver, dim_constructor, dim_status
-- uses: fact_race_results, fact_lap_times, fact_constructor_standings, fact_driver_standings
-- Per warehouse table, the rows with a sound key and those whose key is null or shared.
WITH keyed (table_name, parts) AS (
    SELECT 'dim_date', [date_id] FROM dim_date
    UNION ALL SELECT 'dim_race', [race_id] FROM dim_race
    UNION ALL SELECT 'dim_circuit', [circuit_id] FROM dim_circuit
    UNION ALL SELECT 'dim_driver', [driver_id] FROM dim_driver
    UNION ALL SELECT 'dim_constructor', [constructor_id] FROM dim_constructor
    UNION ALL SELECT 'dim_status', [status_id] FROM dim_status
    UNION ALL SELECT 'fact_race_results', [race_result_id] FROM fact_race_results
    UNION ALL SELECT 'fact_lap_times', [race_id, driver_id, lap] FROM fact_lap_times
    UNION ALL SELECT 'fact_constructor_standings', [race_id, constructor_id] FROM fact_constructor_standings
    UNION ALL SELECT 'fact_driver_standings', [race_id, driver_id] FROM fact_driver_standings
),
judged AS (
    SELECT table_name,
        list_count(parts) = len(parts) AND count(*) OVER (PARTITION BY table_name, parts) = 1 AS is_sound
    FROM keyed
)
SELECT step::INTEGER AS step, table_name,
    count(*) FILTER (is_sound) AS sound, count(*) FILTER (NOT is_sound) AS broken
FROM unnest([
    'dim_date', 'dim_race', 'dim_circuit', 'dim_driver', 'dim_constructor', 'dim_status',
    'fact_race_results', 'fact_lap_times', 'fact_constructor_standings', 'fact_driver_standings'
]) WITH ORDINALITY AS build_order (table_name, step)
LEFT JOIN judged USING (table_name)
GROUP BY ALL
