select * from heatmap where category_group = 'anomaly'
