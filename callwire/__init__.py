"""callwire: API call telemetry on Spark.

Decodes binary call frames, maintains a user directory loaded from CSV
uploads and a key-value store dump, joins each call to its user, routes
malformed records and unknown users to their own outputs, exchanges
enriched calls as JSON, and reports users whose call rate crosses a
threshold in tumbling time windows. Every step is a DataFrame-to-DataFrame
function that runs on tables and, where it makes sense, on streams.
"""

__version__ = "0.1.0"
