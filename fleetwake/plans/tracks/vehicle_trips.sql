-- uses: trips
SELECT * EXCLUDE (weather_condition)
FROM trips
