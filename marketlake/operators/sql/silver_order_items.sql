SELECT * FROM s_items_checked
