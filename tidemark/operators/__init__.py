"""DataFrame-to-DataFrame steps of ingestion.

``filters`` select change windows, ``projection`` shapes raw rows into
staging rows, ``dedupe`` keeps the latest row per key, ``merge`` upserts
a batch into a table, ``checks`` refuses bad mappings and batches,
``history`` works with captured row versions and ``profiling`` measures
source tables.
"""
