SELECT line_text AS payload FROM file_lines WHERE starts_with(split_part(file_path, '/', -1), 'events-')
