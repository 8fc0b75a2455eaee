SELECT * FROM f_rollup
