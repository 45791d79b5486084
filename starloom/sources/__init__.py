"""Sources: the sales topic (Kafka or its offline folder form) and the CSV drop folder."""
