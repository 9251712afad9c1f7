$centroid
