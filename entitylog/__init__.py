"""entitylog: a Spark-native store of JSON entity versions.

Records from any API are wrapped as envelopes and appended to a log
partitioned by type bucket; the library derives current state, history,
per-type views with discovered columns, payload profiles, redaction, load
accounting and streaming upkeep from it, all as Spark DataFrame jobs.
See ``entitylog.jobs`` for runnable jobs and ``entitylog.plans.store`` for
the store.
"""

__version__ = "0.1.0"
