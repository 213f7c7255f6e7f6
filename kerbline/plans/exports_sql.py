"""DuckDB reference queries for the ``kerbline.plans.exports`` results that don't require CSV parsing."""

RECORD_PREVIEW = """
WITH data AS (
    SELECT * FROM event_csv_records QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no, record_id) > 1
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no, record_id)::INT AS row_no, record_id, line
FROM data
WHERE line <> ''
QUALIFY row_no <= 5"""
