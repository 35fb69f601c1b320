"""Structured Streaming versions of the load-time reports.

Every query writes through ``foreachBatch`` into one folder per micro-batch
id, overwriting that folder. Spark replays an unfinished batch under the
same id after a restart, so a replay rewrites the same folder instead of
adding to it: together with the checkpointed offsets and state this gives
exactly-once results. The current answer is read back by merging the
committed batch folders.
"""
