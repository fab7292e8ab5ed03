-- Without songplay_id, whose values differ between runs.
SELECT * FROM facts
