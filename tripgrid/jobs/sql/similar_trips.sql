-- The groups of trips that share region, time of day and both cells, largest first.
FROM trips
|> AGGREGATE count(*) AS trip_count, sort_array(collect_set(datasource)) AS names
   GROUP BY region, time_of_day,
            origin_latitude, origin_longitude, destination_latitude, destination_longitude
|> EXTEND if(size(names) > 0, array_join(names, ', '), NULL) AS datasources
|> DROP names
|> ORDER BY trip_count DESC, region, origin_latitude, origin_longitude
