SELECT sensor_id,
       count(*) FILTER (value BETWEEN 25 AND 45) AS celsius_readings,
       count(*) FILTER (value BETWEEN 77 AND 113) AS fahrenheit_readings,
       count(*) FILTER (value > 104 AND value <= 113) AS hidden_fever_readings,
       units['temp'] AS declared_unit
FROM vitals_history LEFT JOIN sensors USING (sensor_id)
WHERE modality = 'temp' AND flag_type_code IN (0, 1, 2) AND ts_smp IS NOT NULL
GROUP BY sensor_id, declared_unit
HAVING fahrenheit_readings > celsius_readings OR declared_unit = '°F'
