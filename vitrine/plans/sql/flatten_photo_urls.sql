WITH lists AS (
    SELECT status_id, 'extended_media' AS list_name, extended_media AS entries FROM statuses
    UNION SELECT status_id, 'media', media FROM statuses
)
SELECT status_id, list_name, (i - 1)::INT AS entry_index, entry.url AS image_url
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS i FROM lists)
WHERE entry.type = 'photo' AND entry.url IS NOT NULL
