-- The current upload per exact file name (latest upload time, then larger id) and uploads per name.
WITH u AS (SELECT DISTINCT upload_id, file_name, uploaded_at, uploader FROM uploads)
SELECT file_name, arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id, max(uploaded_at) AS uploaded_at,
       arg_max(uploader, (uploaded_at, upload_id)) AS uploader, count(*) AS n_versions
FROM u GROUP BY file_name
