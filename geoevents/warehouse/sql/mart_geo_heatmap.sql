select * from heatmap
