-- Registry companies that carry a stock code.
SELECT corp_code, corp_name, stock_code FROM corp_registry
WHERE stock_code IS NOT NULL AND trim(stock_code) <> ''
