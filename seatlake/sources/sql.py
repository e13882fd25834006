"""DuckDB reference SQL for upload discovery, used by tests to validate the Spark job."""

DISCOVERED_UPLOADS = """
WITH patterns(table_name, preference, pattern, any_case) AS (VALUES
    ('demand.customer', 1, 'customer.csv', true),
    ('demand.customer_group', 1, 'customer_group.csv', true),
    ('supply.airplane', 1, 'airplane.csv', true),
    ('operations.trip', 1, 'trip.csv', true),
    ('operations.order', 1, 'order.csv', true),
    ('supply.airplane_model', 1, 'airplane_model*.json', false),
    ('supply.airplane_model', 2, 'aeroplane_model*.json', false),
    ('supply.airplane_model', 3, '*air*plane*model*.json', false)
), best AS (
    SELECT folder, table_name, file_id, file_name, any_case AS is_sheet
    FROM upload_files JOIN patterns ON (CASE WHEN any_case THEN lower(file_name) ELSE file_name END) GLOB pattern
    QUALIFY row_number() OVER (PARTITION BY folder, table_name ORDER BY preference, file_id DESC) = 1
), chosen AS (
    SELECT * FROM best QUALIFY bool_or(is_sheet) OVER (PARTITION BY folder)
), wanted AS (
    SELECT DISTINCT folder, unnest((SELECT list(table_name) FROM patterns)) AS table_name FROM upload_files
)
SELECT folder, table_name,
    CASE WHEN file_id IS NOT NULL THEN 'found'
        WHEN folder IN (SELECT folder FROM chosen) THEN 'missing' ELSE 'no_workbook' END AS outcome,
    file_id, file_name
FROM wanted LEFT JOIN chosen USING (folder, table_name)"""
