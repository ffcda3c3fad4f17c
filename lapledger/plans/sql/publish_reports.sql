-- uses: driver_points_by_season, retirement_rate_by_season, poles_by_driver, wins_by_constructor
-- uses: races_by_circuit, wins_by_driver, circuit_locations, driver_directory, constructor_directory
-- uses: season_openers, finishers_at_position, constructor_names, driver_tenure_at_constructor
SELECT report, records, (records * len(filled) - list_sum(filled))::BIGINT AS null_fields
FROM (
    SELECT 'driver_points_by_season', (SELECT count(*) FROM driver_points_by_season), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM driver_points_by_season)
    UNION ALL
    SELECT 'retirement_rate_by_season', (SELECT count(*) FROM retirement_rate_by_season), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM retirement_rate_by_season)
    UNION ALL
    SELECT 'poles_by_driver', (SELECT count(*) FROM poles_by_driver), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM poles_by_driver)
    UNION ALL
    SELECT 'wins_by_constructor', (SELECT count(*) FROM wins_by_constructor), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM wins_by_constructor)
    UNION ALL
    SELECT 'races_by_circuit', (SELECT count(*) FROM races_by_circuit), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM races_by_circuit)
    UNION ALL
    SELECT 'wins_by_driver', (SELECT count(*) FROM wins_by_driver), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM wins_by_driver)
    UNION ALL
    SELECT 'circuit_locations', (SELECT count(*) FROM circuit_locations), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM circuit_locations)
    UNION ALL
    SELECT 'driver_directory', (SELECT count(*) FROM driver_directory), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM driver_directory)
    UNION ALL
    SELECT 'constructor_directory', (SELECT count(*) FROM constructor_directory), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM constructor_directory)
    UNION ALL
    SELECT 'season_openers', (SELECT count(*) FROM season_openers), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM season_openers)
    UNION ALL
    SELECT 'finishers_at_position', (SELECT count(*) FROM finishers_at_position), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM finishers_at_position)
    UNION ALL
    SELECT 'constructor_names', (SELECT count(*) FROM constructor_names), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM constructor_names)
    UNION ALL
    SELECT 'driver_tenure_at_constructor', (SELECT count(*) FROM driver_tenure_at_constructor), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM driver_tenure_at_constructor)
) AS counted (report, records, filled)
