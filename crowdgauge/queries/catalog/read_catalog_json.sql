SELECT * EXCLUDE (request_id) FROM (${response_elements})
