SELECT * FROM dim_hub
