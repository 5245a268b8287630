WITH @decoded_lines@, @parsed_datetime@
SELECT file_name, line_no, datetime, timezone('UTC', wall_time) AS event_time FROM dated
