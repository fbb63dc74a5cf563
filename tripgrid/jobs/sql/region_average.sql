-- Trips per week in :region, over the weeks in which it has any.
FROM trips
|> WHERE region = :region
|> AGGREGATE count(*) AS trips GROUP BY week
|> AGGREGATE round(avg(trips), 1) AS weekly_avg_trips
