SELECT user_id, count(*) AS events, sum(v1) AS v1_total, count(DISTINCT file_path) AS files
FROM file_lines JOIN ${usable_payloads} ON line_text = payload
WHERE starts_with(split_part(file_path, '/', -1), 'events-')
GROUP BY user_id
