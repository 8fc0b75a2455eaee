SELECT raw_zip, raw_city, raw_state,
       CASE WHEN trim(raw_zip) = '' THEN NULL
            WHEN regexp_full_match(trim(raw_zip), '[0-9]{1,4}') THEN lpad(trim(raw_zip), 5, '0')
            ELSE trim(raw_zip) END AS zip_code,
       nullif(strip_accents(lower(trim(regexp_replace(raw_city, '\s+', ' ', 'g')))), '') AS city,
       nullif(upper(trim(raw_state)), '') AS state
FROM (SELECT zip_code AS raw_zip, city AS raw_city, state AS raw_state FROM buyers
      UNION SELECT zip_code, city, state FROM sellers
      UNION SELECT zip_code, city, state FROM geolocation) AS t
