SELECT nullif(COLUMNS(* EXCLUDE signup_date), '') AS "\0", signup_date FROM shop_customers
