WITH objects AS (FROM lake_objects), files AS {lake_csvs}, loads AS (
    SELECT 's3_bulk::' || table_name AS source_filename, count(*) AS object_count,
           sum(len(data_rows))::BIGINT AS row_count, string_agg(name, '|' ORDER BY name) AS keys
    FROM {parsed_files} GROUP BY table_name
)
SELECT source_filename, object_count, l.row_count, sha256(keys || '|' || l.row_count) AS checksum,
       'success' AS status, m.row_count::BIGINT AS previous_row_count
FROM loads l LEFT JOIN ingest_manifest m USING (source_filename)
