SELECT * FROM bronze_devices WHERE dt = ${latest_delivery}
