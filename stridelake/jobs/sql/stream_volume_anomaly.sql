SELECT * FROM {mart_data_volume_anomaly}
