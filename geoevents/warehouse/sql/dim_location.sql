select distinct lat as latitude, lon as longitude, region as geo_hash from records where located
