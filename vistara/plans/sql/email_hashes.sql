-- Distinct (trimmed account id, stored e-mail hash) pairs.
WITH email_hashes AS (
  SELECT DISTINCT trim(json_extract_string(j, '$.account_id')) AS user_id,
    json_extract_string(j, '$.account.email_hash') AS email_hash
  FROM (SELECT CASE WHEN json_valid(record_content) AND json_type(record_content) = 'OBJECT'
               THEN CAST(record_content AS JSON) END AS j FROM user_records)
  WHERE json_extract_string(j, '$.account.email_hash') IS NOT NULL
)
SELECT user_id, email_hash FROM email_hashes
