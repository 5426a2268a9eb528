-- uses: poll_record_counts
SELECT * FROM poll_record_counts
