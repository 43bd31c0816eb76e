"""Schemas for the landing tables, which hold raw deliveries before parsing."""

LANDING_COLUMNS = {
    # One row per line of an NDJSON file; `line_no` is 1-based.
    "export_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
        "received_at": "timestamp",
    },
    # One row per JSON file. `kind` is 'source' (records to convert), 'manifest' (a bulk export manifest)
    # or 'search_page' (a saved server response, the only kind that populates the next three columns).
    "json_files": {
        "file_path": "string",
        "kind": "string",
        "search_patient": "string",
        "search_type": "string",
        "page_no": "int",
        "body": "string",
        "received_at": "timestamp",
    },
    # Files that have been fully ingested into the two tables above.
    "landed_files": {"file_path": "string"},
    # One row per line of a TSV file in a vocabulary download; `download_id` increases over time.
    "vocab_lines": {
        "download_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}
