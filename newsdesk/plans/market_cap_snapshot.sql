-- Caps of master companies on the last session on or before $as_of, filed under $month.
WITH master AS ($company_master
), um AS (
    SELECT stock_code, arg_min(stock_name, corp_code) AS corp_name,
           arg_min(main_indus_name, corp_code) AS industry_name
    FROM master GROUP BY stock_code
), q AS (
    SELECT DISTINCT stock_code, trade_date, market_cap FROM daily_quotes
    WHERE trade_date = (SELECT max(session_date) FROM trading_sessions WHERE session_date <= DATE '$as_of')
)
SELECT um.stock_code, um.corp_name, um.industry_name, q.market_cap, '$month' AS reg_month
FROM q JOIN um ON um.stock_code = CASE WHEN length(q.stock_code) >= 6 THEN q.stock_code
                                       ELSE lpad(q.stock_code, 6, '0') END
