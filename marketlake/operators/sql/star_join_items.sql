SELECT * FROM star_items
