"""Incremental loading: file streams of landed documents and of banking
events, with durable progress (stream checkpoints) and repeatable sinks."""
