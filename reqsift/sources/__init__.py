"""Readers and writers for job inputs and results."""
