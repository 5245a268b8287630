WITH @decoded_lines@
SELECT file_name, line_no, datetime, "machineID",
    CASE WHEN volt IS NULL OR isnan(volt) THEN 50.0 ELSE volt END AS volt,
    CASE WHEN rotate IS NULL OR isnan(rotate) THEN 50.0 ELSE rotate END AS rotate,
    CASE WHEN pressure IS NULL OR isnan(pressure) THEN 50.0 ELSE pressure END AS pressure,
    CASE WHEN vibration IS NULL OR isnan(vibration) THEN 50.0 ELSE vibration END AS vibration
FROM decoded
