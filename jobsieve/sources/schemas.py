"""Declared schemas of the landed tables. All timestamps are timezone-naive and share one clock."""

SCHEMAS = {
    # One row per result card shown on a page. Rows with the same card_id are duplicates.
    "job_cards": """
        card_id bigint, run_id string, candidate_id string, keyword string,
        search_location string, distance int, page_id bigint, page_start int, pos int,
        seen_at timestamp_ntz, landed_at timestamp_ntz, attr_id string, hrefs array<string>,
        card_text string, company_text string, location_text string,
        apply_button struct<href: string, opened_url: string>
    """,
    # One row per result page load. Rows with the same page_id are duplicates.
    "result_pages": """
        page_id bigint, run_id string, candidate_id string, keyword string,
        fetched_at timestamp_ntz, url string, html string,
        scroll_heights array<int>, card_counts array<int>
    """,
    # Page snapshot taken after a card was clicked. Rows with the same detail_id are duplicates.
    "detail_pages": """
        detail_id bigint, run_id string, job_id string, fetched_at timestamp_ntz,
        is_easy_apply boolean, html string, opened_url string
    """,
    # One row per candidate entry in a workflow config, including the workflow's settings.
    "candidate_configs": """
        config_id bigint, workflow_id bigint, candidate_id string, name string,
        username string, password string, keywords array<string>, title_filters array<string>,
        job_type_filters array<string>, locations array<string>, distance_miles int,
        run_extract boolean,
        settings struct<
            distance_miles: int, default_location: string, search_timespan: string,
            default_keywords: string, blacklist_words: string, jobs_per_location_limit: int,
            total_run_limit: int, distance_buckets: array<int>, dry_run: boolean
        >
    """,
    # Experience level filters for each config entry, one row per config_id.
    "candidate_levels": "config_id bigint, experience_levels array<int>",
    # Local cache of the backend's candidates, one row per candidate_id.
    "candidate_cache": """
        candidate_id string, name string, email string, created_at timestamp_ntz,
        zipcode string, username string, password string
    """,
    # One row per backend API response. Rows with the same response_id are duplicates.
    "api_responses": """
        response_id bigint, fetched_at timestamp_ntz, endpoint string, status_code int,
        content_type string, body string
    """,
    # Workflow schedules, one row per schedule_id.
    "schedules": """
        schedule_id bigint, workflow_id bigint, frequency string, interval_value int,
        next_run_at string, last_run_at string, is_running int
    """,
    # One row per lock acquired by a scheduler tick. Rows with the same lock_id are duplicates.
    "schedule_locks": """
        lock_id bigint, schedule_id bigint, run_id string, locked_at timestamp_ntz,
        unlocked_at timestamp_ntz
    """,
    # History of saved job records, one row per id.
    "extracted_jobs": """
        id string, job_id string, url string, apply_url string, title string, company string,
        location string, zipcode string, date_extracted timestamp_ntz, candidate_id string,
        is_easy_apply boolean
    """,
    # The backend's positions, one row per (source, source_uid).
    "job_positions": """
        source string, source_uid string, title string, company_name string, location string,
        city string, state string, zip string, country string, job_url string, status string,
        created_at timestamp_ntz, updated_at timestamp_ntz, job_url_type string
    """,
    # One row per counter or error event in a run. Rows with the same event_id are duplicates.
    "run_events": """
        event_id bigint, run_id string, candidate_id string, schedule_id bigint,
        ts timestamp_ntz, level string, step string, event string, job_id string,
        exception_type string, message string
    """,
    # One row per physical log line. line_id increases within a file; repeated IDs are duplicates.
    "log_lines": "line_id bigint, log_file string, line string",
    # One row per attempt to apply to a posting. Rows with the same attempt_id are duplicates.
    "apply_attempts": """
        attempt_id bigint, run_id string, candidate_id string, attempted_at timestamp_ntz,
        job_id string, page_title string, button_text string, succeeded boolean,
        proxy_used string, answers array<struct<question: string, answer: string>>
    """,
    # Registry of HTML selector rules, one row per rule and release.
    "selector_rules": """
        rule_id bigint, released_at timestamp_ntz, name string, shape string, strategy string,
        primary_value string, fallback_value string
    """,
}
