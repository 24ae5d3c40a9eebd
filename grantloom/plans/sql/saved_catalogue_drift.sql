-- uses: compare_file_choice, catalogues, current_catalogue
WITH kept AS (
    SELECT old.polled_at,
           old.close_date IS DISTINCT FROM now.close_date OR old.s2_date IS DISTINCT FROM now.s2_date AS moved
    FROM catalogues old JOIN current_catalogue now ON old.ccm2_id IS NOT DISTINCT FROM now.ccm2_id),
saved AS (
    SELECT folder, file_name, polled_at
    FROM catalogue_files JOIN compare_file_choice USING (folder, modified_at)
    WHERE file_name = latest_file
    QUALIFY file_id = max(file_id) OVER (PARTITION BY folder))
SELECT *,
       (SELECT count(*) FROM current_catalogue)
           - (SELECT count(*) FROM kept WHERE polled_at = saved.polled_at) AS missing_count,
       (SELECT count(*) FROM catalogues WHERE polled_at = saved.polled_at)
           - (SELECT count(*) FROM kept WHERE polled_at = saved.polled_at) AS withdrawn_count,
       (SELECT count(*) FROM kept WHERE polled_at = saved.polled_at AND moved) AS moved_count
FROM saved
