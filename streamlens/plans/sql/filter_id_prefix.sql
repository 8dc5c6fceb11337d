SELECT file_name, line_no, value FROM sensor_lines WHERE starts_with(value, 'sensor_1')
