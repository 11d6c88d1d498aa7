-- Test rows: the first four hex digits of md5('42:' || row_id) sort below '3333'.
SELECT row_id, substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 4) < '3333' AS is_test FROM passengers
