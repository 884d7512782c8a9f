-- The dates that a load adds.
SELECT
    member_key AS date_key,
    try_cast(spelling AS DATE) AS calendar_date,
    year(calendar_date)::INT AS cal_year,
    month(calendar_date)::INT AS cal_month,
    day(calendar_date)::INT AS cal_day,
    quarter(calendar_date)::INT AS cal_quarter
FROM members
WHERE dim_name = 'date'
