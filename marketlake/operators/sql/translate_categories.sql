SELECT * FROM s_translated
