SELECT * FROM extracted_jobs WHERE (date_extracted < TIMESTAMP '2025-01-28') IS NOT TRUE
