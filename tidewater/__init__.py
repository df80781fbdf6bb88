"""tidewater: Spark-native analytics for developer-activity event feeds.

The package turns landed feed pages and broker records into routed topic
records, flat event tables, windowed metrics, sentiment-labelled commits and
report tables.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so the same code runs on batches and on
Structured Streaming inputs; sources and sinks sit at the edges.
"""

DEFAULT_TOPIC_PREFIX = "dev_events"
DEFAULT_DEAD_LETTER_TOPIC = "dev_events_dlq"
