WITH raw AS (
    SELECT account_id, created_at,
           nullif(trim(COLUMNS(['full_name', 'email', 'phone', 'gender', 'birth_date']), ' '), '')
               AS 'raw_\0'
    FROM accounts
), parsed AS (
    SELECT *, regexp_replace(raw_phone, '[^0-9]', '', 'g') AS digits,
           CASE WHEN regexp_full_match(raw_birth_date, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')
                THEN try_strptime(raw_birth_date, ['%Y-%m-%d', '%d/%m/%Y'])::DATE END AS born
    FROM raw
)
SELECT account_id,
       regexp_replace(raw_full_name, ' +', ' ', 'g') AS full_name,
       CASE WHEN raw_email LIKE '_%@%.%' AND raw_email NOT LIKE '% %'
             AND raw_email NOT LIKE '%@%@%' THEN lower(raw_email) END AS email,
       CASE WHEN length(digits) BETWEEN 8 AND 15 THEN '+' || digits END AS phone,
       CASE WHEN lower(raw_gender) IN ('f', 'female') THEN 'female'
            WHEN lower(raw_gender) IN ('m', 'male') THEN 'male'
            WHEN raw_gender IS NOT NULL THEN 'other' END AS gender,
       CASE WHEN born > DATE '1900-01-01' AND born <= created_at::DATE THEN born END AS birth_date,
       list_concat(
           if(raw_birth_date IS NOT NULL AND birth_date IS NULL, ['birth_date'], []),
           if(raw_email IS NOT NULL AND email IS NULL, ['email'], []),
           if(raw_phone IS NOT NULL AND phone IS NULL, ['phone'], [])
       ) AS rejected
FROM parsed
