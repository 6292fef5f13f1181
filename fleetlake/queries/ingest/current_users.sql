SELECT * FROM bronze_users WHERE dt = ${latest_delivery}
