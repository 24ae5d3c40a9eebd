-- uses: topic_history
SELECT * FROM topic_history
WHERE valid_from <= TIMESTAMPTZ '2025-05-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2025-05-01 00:00:00+00')
