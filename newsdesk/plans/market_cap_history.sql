-- Month-end snapshots for every month of 2021-2022.
WITH master AS ($company_master
), um AS (
    SELECT stock_code, arg_min(stock_name, corp_code) AS corp_name,
           arg_min(main_indus_name, corp_code) AS industry_name
    FROM master GROUP BY stock_code
), months AS (
    SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2022-12-01', INTERVAL 1 MONTH)) AS DATE) AS m
), filing AS (
    SELECT strftime(m, '%Y-%m') AS reg_month,
           (SELECT max(session_date) FROM trading_sessions s WHERE s.session_date <= last_day(months.m)) AS d
    FROM months
), q AS (
    SELECT DISTINCT stock_code, trade_date, market_cap FROM daily_quotes
)
SELECT um.stock_code, um.corp_name, um.industry_name, q.market_cap, f.reg_month
FROM filing f JOIN q ON q.trade_date = f.d
JOIN um ON um.stock_code = CASE WHEN length(q.stock_code) >= 6 THEN q.stock_code
                                ELSE lpad(q.stock_code, 6, '0') END
