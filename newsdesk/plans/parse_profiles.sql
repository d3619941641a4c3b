-- Profile responses that are JSON objects with status 000, fields as given.
SELECT corp_code, fetched_at,
       payload->>'corp_name' AS corp_name, payload->>'stock_name' AS stock_name,
       payload->>'stock_code' AS stock_code, payload->>'induty_code' AS induty_code
FROM company_profiles
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND payload->>'status' = '000'
