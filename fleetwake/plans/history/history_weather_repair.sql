-- uses: history, weather_observations
WITH corrections AS (
    SELECT id, observed.weather_condition AS new_condition, observed.temperature AS new_temperature
    FROM (
        SELECT id, event_time
        FROM history
        WHERE coalesce(weather_condition, 'Unknown') = 'Unknown' AND event_time IS NOT NULL
    )
    ASOF JOIN weather_observations AS observed ON event_time >= valid_from
)
SELECT id, coalesce(new_condition, weather_condition) AS weather_condition,
    coalesce(new_temperature, temperature) AS temperature, new_condition IS NOT NULL AS repaired
FROM history
LEFT JOIN corrections USING (id)
