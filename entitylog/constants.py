"""Values that fix the store's observable behaviour, stated together.

Changing any of them changes results: bucket numbers and directory names,
which payload becomes a type's exemplar, view and table names, and column
layouts.
"""

from __future__ import annotations

# Number of type buckets: bucket = abs(Fingerprint64(type) rem 4000).
BUCKETS = 4000
# Newest log rows per type in the sample the exemplar payload is picked from.
SAMPLE_SIZE = 999
# Pattern whose matches score a payload: a double-quoted key followed directly by a colon.
KEY_PATTERN = '"([^"]*)":'
# Name prefixes of the store's entity views and of its tables.
VIEW_PREFIX = "brv_"
STORE_TABLE_PREFIX = "brs_"
# The bucketed version log table and its bucket column.
LOG_TABLE = "brs_audit_partition"
BUCKET_COLUMN = "partition_entity_type"
# Envelope columns, in order.
ENVELOPE_COLUMNS = ("entity_href", "entity_id", "entity_type", "entity_data", "event_type", "event_moment")
# The three columns every entity view starts with.
FIXED_COLUMNS = ("entity_href", "entity_id", "event_moment")
