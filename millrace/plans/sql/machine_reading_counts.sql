WITH @decoded_lines@
SELECT "machineID", count(*) AS count FROM decoded GROUP BY "machineID"
