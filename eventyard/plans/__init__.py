"""Jobs that write: ingest, loading, dead letters, rollup maintenance and table upkeep.

Each job takes its input DataFrames and target paths, decides what to write before writing it
(the decision is checkpointed, so re-evaluation after the write cannot change it), and returns
what it wrote, read back.
"""
