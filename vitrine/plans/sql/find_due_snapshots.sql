WITH seen AS (
    SELECT keyword, max(batch_version) AS seen_version FROM speed_writes GROUP BY ALL
)
SELECT keyword, max(b.batch_version) AS batch_version, seen_version,
    count(DISTINCT b.batch_version)::INT AS batches_behind
FROM batch_clusters b LEFT JOIN seen USING (keyword)
WHERE seen_version IS NULL OR b.batch_version > seen_version
GROUP BY keyword, seen_version
