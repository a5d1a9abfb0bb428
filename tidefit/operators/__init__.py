"""DataFrame operators and Spark ML stages that are independent of any specific table schema."""
