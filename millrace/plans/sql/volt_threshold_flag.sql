WITH @decoded_lines@
SELECT file_name, line_no, volt, CASE WHEN isnan(volt) OR volt > 30 THEN 1 ELSE 0 END AS volt_flag FROM decoded
