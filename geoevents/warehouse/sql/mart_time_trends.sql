select * from trends
