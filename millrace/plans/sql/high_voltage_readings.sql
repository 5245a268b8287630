WITH @decoded_lines@
SELECT file_name, line_no, datetime, "machineID", volt FROM decoded
WHERE isnan(volt) OR volt > 200
