"""Readers and writers. Parsing of raw inputs into typed rows lives here too, so
batch jobs and streams share it."""
