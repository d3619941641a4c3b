"""Structured Streaming versions of the incremental jobs.

Each ``start_*`` function reads a folder of arriving Parquet files with an
explicit schema, keeps its progress (and state, where there is any) in a
checkpoint folder and writes to a sink folder; it returns the running
``StreamingQuery``.  Restarting with the same checkpoint resumes exactly
where the previous run stopped.  ``read_*`` functions give the sink's
current contents as a batch DataFrame.
"""
