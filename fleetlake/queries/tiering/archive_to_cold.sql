SELECT if(event_date < ${latest_delivery} - 30, 'cold', 'hot') AS tier, * EXCLUDE (event_date)
FROM ${silver_readings}
