SELECT cal_year, cal_month, count(*) AS flights
FROM fact_flight JOIN dim_date ON date_key = departure_date_key
GROUP BY ALL
ORDER BY cal_year, cal_month
