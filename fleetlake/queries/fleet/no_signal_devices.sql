SELECT device_id, metric_date, user_id, model, firmware FROM ${device_health} WHERE NOT has_signal
