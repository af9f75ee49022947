"""Readers for the telemetry tables and the JSON payloads they carry, and table writers."""
