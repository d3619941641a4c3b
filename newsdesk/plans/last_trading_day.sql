-- Latest session on or before every day of 2021-2022.
WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT day, (SELECT max(session_date) FROM trading_sessions s WHERE s.session_date <= days.day) AS last_session
FROM days
