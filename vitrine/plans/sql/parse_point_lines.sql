SELECT file_name, line_no, point, len(point)::INT AS dimension, tag FROM parsed_lines
