-- with: labelled_facts
SELECT
    CASE grouping(cal_year, cal_quarter, cal_month, cal_day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'total'
    END AS grain,
    cal_year, cal_quarter, cal_month, cal_day,
    count(*) AS tickets,
    count(DISTINCT passenger_key) AS passengers,
    round(sum(exact_usd), 2)::DOUBLE AS revenue_usd
FROM labelled_facts JOIN dim_date ON date_key = departure_date_key
GROUP BY ROLLUP (cal_year, cal_quarter, cal_month, cal_day)
