-- The datasource that reported last in each of the :top_regions busiest regions, newest first.
FROM trips
|> AGGREGATE count(*) AS trips, max(datetime) AS seen GROUP BY region, datasource
|> EXTEND (seen IS NULL, -unix_micros(seen), datasource IS NULL, datasource) AS newest_first
|> AGGREGATE sum(trips) AS trips, min_by(datasource, newest_first) AS datasource,
             max(seen) AS datetime
   GROUP BY region
|> ORDER BY trips DESC, region NULLS LAST
|> LIMIT int(:top_regions)
|> WHERE region IS NOT NULL
|> DROP trips
|> ORDER BY datetime DESC, region
