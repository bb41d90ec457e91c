SELECT * EXCLUDE (layer, received_at) FROM resolved_requests
