WITH days AS (
    SELECT unnest(range(DATE '2020-01-01', max(loaded_at)::DATE + INTERVAL 2 YEARS, INTERVAL 1 DAY))::DATE AS d
    FROM billing_invoices
)
SELECT d AS date_day, year(d)::INT AS calendar_year, quarter(d)::INT AS calendar_quarter,
       month(d)::INT AS calendar_month, strftime(d, '%Y-%m') AS year_month, week(d)::INT AS week_of_year,
       strftime(d, '%Y-W%V') AS year_week, day(d)::INT AS day_of_month, dayofweek(d)::INT AS day_of_week_num,
       dayname(d) AS day_of_week_name, dayofyear(d)::INT AS day_of_year, isodow(d) > 5 AS is_weekend,
       CASE WHEN year(d) > 2026 THEN NULL
            WHEN month(d) = 11 AND dayname(d) = 'Thursday' AND day(d) BETWEEN 22 AND 28 THEN 'Thanksgiving'
            ELSE MAP {'01-01': 'New Year''s Day', '07-04': 'Independence Day',
            '12-25': 'Christmas'}[strftime(d, '%m-%d')]
       END AS holiday_name,
       holiday_name IS NOT NULL AS is_holiday
FROM days
