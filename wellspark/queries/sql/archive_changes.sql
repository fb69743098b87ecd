WITH downloads AS (
    SELECT feed_id, file_name, fetched_at, run_id, sha256(content) AS hash,
           hash <> lag(hash) OVER (PARTITION BY feed_id, file_name ORDER BY fetched_at, run_id) AS changed
    FROM archives
    JOIN refresh_runs USING (run_id)
    WHERE file_name LIKE '%.zip'
)
SELECT feed_id, file_name, count(*) AS downloads, count(*) FILTER (changed) AS changes,
       max(fetched_at) FILTER (changed) AS changed_at, last(hash ORDER BY fetched_at, run_id) AS sha256
FROM downloads
GROUP BY ALL
