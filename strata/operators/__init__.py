"""DataFrame-to-DataFrame operators that build, repair and query SCD Type 2 history tables."""
