"""castdesk: turn podcast episode transcripts into news digests with Spark.

Every operator takes and returns DataFrames, so a run handles all pending
episodes at once on the cluster: transcripts are assembled and cut into
sections by native Spark expressions, model calls run on executors through
one batch-inference operator, and result tables are kept current with keyed
upserts.

Layout:
    sources    table schemas, validated loading and the versioned table store
    functions  column expressions (sections, labels, sentiment parsing, tokens)
    operators  DataFrame operators (episodes, transcripts, replies, images)
    plans      jobs over whole tables, each callable as (spark, tables_dir)
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
