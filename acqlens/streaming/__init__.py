"""Structured Streaming jobs over arriving installs, revenue events and
delivered CSV files.

Every query keeps its progress in a checkpoint folder, so it can be stopped
and restarted any number of times.  Stateful queries keep their state in
Spark's state store and upsert what changed into stored tables from
``foreachBatch``; every upsert replaces rows by key, so a micro-batch that is
replayed after a failure writes the same result again.
"""

# What one micro-batch reads, at most about.  Counted in bytes, as feeds of many
# small files would otherwise take a batch, with its fixed costs, for every few.
BATCH_SIZE = 2**30
