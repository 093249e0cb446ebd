-- Rejected lines with the first reason.
SELECT file_id, line_no, line, reason FROM {{classified_lines}} c WHERE reason IS NOT NULL
