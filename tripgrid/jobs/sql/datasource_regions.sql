-- The regions in which :datasource has reported, with its trips in each.
FROM trips
|> WHERE datasource = :datasource
|> AGGREGATE count(*) AS trip_count GROUP BY region
|> ORDER BY trip_count DESC, region NULLS LAST
