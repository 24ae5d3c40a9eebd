-- uses: curated
SELECT * FROM curated
