"""Table and message sources and sinks: Parquet tables by name, day and time-range scans, Kafka or file topics."""
