-- Per region and datasource, how many trips lie in stored groups of at least :min_trips trips.
-- Trips are counted before the join, so that a huge group is one row on either side.
FROM raw_trips
|> EXTEND pmod(unix_seconds(datetime), 86400) DIV 3600 AS utc_hour
|> AGGREGATE count(*) AS own_trips
   GROUP BY region, datasource,
            CASE WHEN utc_hour BETWEEN 5 AND 11 THEN 'Morning'
                 WHEN utc_hour BETWEEN 12 AND 18 THEN 'Afternoon'
                 ELSE 'Night' END AS time_of_day,
            round(origin_coord.lat, 1) AS from_lat, round(origin_coord.lon, 1) AS from_lon,
            round(destination_coord.lat, 1) AS to_lat, round(destination_coord.lon, 1) AS to_lon
|> AS own
|> LEFT JOIN grouped_trips AS stored
   ON own.region <=> stored.region AND own.time_of_day = stored.time_of_day
      AND from_lat <=> origin_latitude AND from_lon <=> origin_longitude
      AND to_lat <=> destination_latitude AND to_lon <=> destination_longitude
|> AGGREGATE sum(own_trips) AS trip_count,
             sum(if(stored.trip_count >= :min_trips, own_trips, 0)) AS similar_trips,
             max(stored.trip_count) AS largest_group
   GROUP BY own.region, datasource
