-- uses: url_types
SELECT coalesce(job_id, '') AS source_job_id, coalesce(title, '') AS title,
    coalesce(company, '') AS company, coalesce(location, '') AS location,
    coalesce(zipcode, '') AS zipcode, coalesce(url, '') AS board_url,
    coalesce(apply_url, '') AS apply_url,
    coalesce(strftime(date_extracted, '%Y-%m-%d %H:%M:%S'), '') AS date_extracted,
    is_easy_apply IS NOT TRUE AS is_non_easy_apply, job_url_type
FROM extracted_jobs JOIN url_types USING (id)
