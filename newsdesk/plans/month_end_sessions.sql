-- Latest session on or before the last day of every month of 2021-2022.
WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2022-12-01', INTERVAL 1 MONTH)) AS DATE) AS m
)
SELECT strftime(m, '%Y-%m') AS reg_month,
       (SELECT max(session_date) FROM trading_sessions s WHERE s.session_date <= last_day(months.m)) AS last_session
FROM months
