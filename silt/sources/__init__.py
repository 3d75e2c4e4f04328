"""Reading and writing files, catalog tables, JDBC tables and JSON documents."""
