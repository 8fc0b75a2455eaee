SELECT * FROM d_seller
