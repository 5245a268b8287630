WITH @decoded_lines@
SELECT file_name, line_no, volt, vibration FROM decoded
