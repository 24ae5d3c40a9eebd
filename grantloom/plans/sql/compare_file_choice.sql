SELECT folder, count(*) FILTER (is_catalogue) AS candidate_count,
       last(file_name ORDER BY modified_at, file_name) FILTER (is_catalogue) AS latest_file,
       max(modified_at) FILTER (is_catalogue) AS modified_at,
       max(file_name) FILTER (file_name = 'HE_calls_2025-04-08.xlsx') AS explicit_file
FROM (SELECT *, file_name GLOB 'HE_calls*.xlsx' AND NOT contains(file_name, 'new') AS is_catalogue FROM catalogue_files)
GROUP BY folder
