"""Structured Streaming jobs driven by object-created notifications and arriving extract files.

Each job reads its source with ``readStream``, processes micro-batches with
``foreachBatch`` using the batch operators, and keeps its state in append-only
logs (see :mod:`lakeshore.streaming.log`). The stream checkpoint is the
acknowledgement: it is committed only after the batch's log is written.
"""
