-- Trips per week and occupied origin cell in the box :min_lat, :max_lat, :min_lon, :max_lon.
-- The first, wider test is on stored values, so that Parquet can skip data by it.
FROM trips
|> WHERE origin_coord.lat BETWEEN :min_lat - 0.1 AND :max_lat + 0.1
     AND origin_coord.lon BETWEEN :min_lon - 0.1 AND :max_lon + 0.1
|> WHERE origin_latitude BETWEEN :min_lat AND :max_lat
     AND origin_longitude BETWEEN :min_lon AND :max_lon
|> AGGREGATE count(*) AS trips GROUP BY week, origin_latitude, origin_longitude
|> AGGREGATE round(avg(trips), 1) AS weekly_avg_trips
