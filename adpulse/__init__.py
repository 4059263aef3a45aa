"""adpulse: advertising performance analytics on Apache Spark.

The package turns daily ad records from a warehouse connector and a raw
fallback API feed into a conformed fact table, finds "winner" ads whose
cumulative spend and return on ad spend cross tier thresholds, and keeps an
append-only queue and ledger so each new winner is alerted once.

Layout:

* ``functions``  - column-expression builders (parsing, naming conventions,
  action lists, calendar); pure ``Column -> Column`` helpers.
* ``sources``    - readers with declared schemas and append-only sinks.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``plans``      - end-to-end jobs and the named queries built from operators.
* ``streaming``  - Structured Streaming jobs over landed files.
"""

from adpulse.config import (
    AlertConfig,
    IngestConfig,
    NamingConfig,
    TierConfig,
)

__all__ = ["AlertConfig", "IngestConfig", "NamingConfig", "TierConfig"]
