"""Data quality checks for incoming data, dropped rows and the finished star schema."""
