WITH $file_verdicts
SELECT * FROM file_verdicts
