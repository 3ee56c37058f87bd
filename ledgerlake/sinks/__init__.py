"""Writers: staging table layouts, the insert-only mart merge, JDBC append."""
