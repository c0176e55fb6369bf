select * from raw_places
