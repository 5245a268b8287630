WITH @decoded_lines@
SELECT file_name, line_no, datetime, "machineID",
    CASE WHEN volt = 10.0 THEN 20.0 ELSE volt END AS volt,
    CASE WHEN rotate = 10.0 THEN 20.0 ELSE rotate END AS rotate,
    CASE WHEN pressure = 10.0 THEN 20.0 ELSE pressure END AS pressure,
    CASE WHEN vibration = 10.0 THEN 20.0 ELSE vibration END AS vibration
FROM decoded
