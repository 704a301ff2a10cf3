SELECT
    path, if(contains(path, '/'), split_part(path, '/', 1), NULL) AS folder,
    octet_length(content) AS size_bytes, md5(content) AS md5, arrived_at,
    nullif(first_value(path) OVER (PARTITION BY content ORDER BY arrived_at, path), path) AS copy_of
FROM staged_files
