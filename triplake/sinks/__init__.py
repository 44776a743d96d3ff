"""Writers: single-file reports, period-partitioned lakes and tables."""
