-- Every upload classified by its file-name suffix.
SELECT upload_id, batch_id, file_name,
       CASE WHEN lower(file_name) LIKE '%.xml' THEN 'xml' WHEN lower(file_name) LIKE '%.zip' THEN 'zip'
            ELSE 'rejected' END AS kind,
       NOT (lower(file_name) NOT LIKE '%.xml' AND lower(file_name) NOT LIKE '%.zip') AS accepted,
       CAST(octet_length(content) AS BIGINT) AS size_bytes
FROM cfdi_uploads
