SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY registration_sk ORDER BY version_start DESC) AS rn
  FROM registrations WHERE TRUE
) WHERE rn = 1
