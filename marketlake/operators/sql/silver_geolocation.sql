SELECT DISTINCT * FROM (
  SELECT CASE WHEN trim(zip_code) = '' THEN NULL
              WHEN regexp_full_match(trim(zip_code), '[0-9]{1,4}') THEN lpad(trim(zip_code), 5, '0')
              ELSE trim(zip_code) END AS zip_code,
         lat, lng,
         nullif(strip_accents(lower(trim(regexp_replace(city, '\s+', ' ', 'g')))), '') AS city,
         nullif(upper(trim(state)), '') AS state
  FROM geolocation
  WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180) AS g
