SELECT * FROM s_canonical
