SELECT b.customer_id, b.zip_code, b.city, b.state, c.lat, c.lng
FROM s_buyers AS b LEFT JOIN s_centroids AS c ON b.zip_code = c.zip_code
