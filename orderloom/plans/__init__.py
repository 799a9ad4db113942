"""ETL from an extract to the star schema: build the candidate rows for each table and load them."""
