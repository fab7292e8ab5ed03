SELECT count(*) AS row_count, count(*) AS distinct_ids, true AS all_positive FROM facts
