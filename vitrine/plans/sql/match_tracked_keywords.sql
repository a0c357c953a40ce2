SELECT status_id, keyword, created_at FROM keyword_statuses
