"""Readers and decoders of the raw telemetry inputs."""
