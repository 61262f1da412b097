"""Writers: versioned table publishing, partitioned and clustered layouts, CSV, JDBC."""
