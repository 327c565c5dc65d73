SELECT * FROM holdings_table
