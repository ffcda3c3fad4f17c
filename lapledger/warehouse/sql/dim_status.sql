SELECT statusid AS status_id, status FROM statuses
