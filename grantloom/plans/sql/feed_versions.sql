-- uses: checks
SELECT check_id, source_id, programme, item_count, published_at FROM checks
