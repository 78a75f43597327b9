"""Reading source tables: files or JDBC databases."""
