"""Structured Streaming versions of the history features and rules.

Rows wait in a table until the watermark has passed them, so every released row sees
exactly the history a batch job would give it; repeats and rows that arrive behind the
watermark are dropped by Spark, which keeps only keys in its state, and counted.  Each micro-batch of released
rows is judged as one table (``runner``).  Its number and its own folder, together
with the checkpoint, make a restart resume without lost or repeated rows.  Rules that
no window expresses can handle rows key by key in Python (``ordered``).
"""
