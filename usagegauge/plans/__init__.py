"""End-to-end jobs: decoding pipeline, warehouse loads and per-report jobs."""
