"""Structured Streaming jobs that resume from their checkpoint in ``output_dir``."""
