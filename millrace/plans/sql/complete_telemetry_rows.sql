WITH @decoded_lines@
SELECT * FROM decoded
WHERE datetime IS NOT NULL AND "machineID" IS NOT NULL
  AND volt IS NOT NULL AND rotate IS NOT NULL AND pressure IS NOT NULL AND vibration IS NOT NULL
  AND NOT (isnan(volt) OR isnan(rotate) OR isnan(pressure) OR isnan(vibration))
