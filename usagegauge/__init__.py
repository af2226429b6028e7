"""usagegauge: Spark jobs for coding-assistant usage telemetry.

The package turns raw JSON-lines log exports and event-bus messages into
validated events, typed fact tables and sessions, and computes usage reports
(tokens, cost, latency, tools, errors) and series statistics over them.

Layers:

* ``functions``  - Column expressions (number grammar, timestamps, dates).
* ``sources``    - readers and decoders for the raw inputs.
* ``operators``  - DataFrame -> DataFrame operators (validation, extraction,
                   sessions, reports, metrics, series statistics).
* ``plans``      - end-to-end jobs: ingestion into a warehouse folder, and
                   one function per report taking ``(spark, source_dir)``.
* ``streaming``  - Structured Streaming ingestion of the event bus.
"""

__version__ = "0.1.0"
