"""End-to-end plans: the master ETL, the SQL-style reports and the dashboard
analyses, each a function of DataFrames."""
