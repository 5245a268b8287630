WITH @decoded_lines@
SELECT * FROM decoded
