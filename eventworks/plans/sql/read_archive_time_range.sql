SELECT file_path, window_start, window_end, line_text
FROM ${published_lines}
WHERE window_start < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND window_end > TIMESTAMPTZ '2024-12-31 23:25:00+00'
