"""Sources and sinks: tables, topic folders, Kafka brokers and shared storage."""
