-- Listed companies from their latest usable profile, with padded stock code and industry class.
WITH usable AS (
    SELECT corp_code, fetched_at, payload,
           payload->>'stock_name' AS stock_name, payload->>'stock_code' AS stock_code,
           payload->>'induty_code' AS induty_code
    FROM company_profiles
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND payload->>'status' = '000'
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY corp_code ORDER BY fetched_at DESC, payload DESC) AS r
        FROM usable) WHERE r = 1
), listed AS (
    SELECT corp_code FROM corp_registry WHERE stock_code IS NOT NULL AND trim(stock_code) <> ''
), coded AS (
    SELECT l.*, CASE WHEN length(induty_code) >= 2 THEN substr(induty_code, 1, 2) END AS p2
    FROM latest l WHERE corp_code IN (SELECT corp_code FROM listed)
), classed AS (
    SELECT *, CASE
        WHEN p2 IN ('64','65','66') THEN 0
        WHEN p2 IN ('26','58','59','60','61','62','63') THEN 1
        WHEN p2 IN ('41','42','68','72') THEN 2
        WHEN p2 IN ('19','20','21','22') THEN 3
        WHEN p2 IN ('10','11','12','56') THEN 4
        WHEN p2 IN ('27','28','29','30','31') THEN 5
        WHEN p2 IN ('45','46','47') THEN 6
        ELSE 7 END AS cls
    FROM coded
)
SELECT corp_code, stock_name,
       CASE WHEN length(stock_code) >= 6 THEN stock_code ELSE lpad(stock_code, 6, '0') END AS stock_code,
       CASE WHEN length(induty_code) > 0 THEN substr(induty_code, 1, 2) END AS induty_code_short,
       CAST(cls AS INTEGER) AS main_indus_code,
       ['금융업','IT정보통신업','건설업','화학제약','음식료업','기계장비','판매유통','기타'][cls + 1] AS main_indus_name
FROM classed
