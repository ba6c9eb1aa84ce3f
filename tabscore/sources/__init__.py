"""Readers and writers: tables, the CSV split sink, message topics (Kafka or a
folder standing in for one) and model artifacts."""
