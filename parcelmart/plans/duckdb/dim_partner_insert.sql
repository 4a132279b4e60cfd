SELECT * FROM dim_partner
