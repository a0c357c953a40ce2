SELECT keyword, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start, count(*) AS status_count,
    count(*) FILTER (len(photos) > 0) AS photo_statuses,
    sum(coalesce(len(list_distinct(photos)), 0))::BIGINT AS photo_count
FROM keyword_statuses
GROUP BY ALL
