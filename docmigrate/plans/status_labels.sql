SELECT statusId, upper(replace(status, ' ', '_')) AS status FROM status_code
