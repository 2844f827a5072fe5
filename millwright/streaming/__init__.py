"""Structured Streaming jobs for file notifications, audit records and work orders.

Each job stores its checkpoint and output under one directory and resumes from there on restart. ``writer`` returns
an unstarted stream writer, so the caller can set the trigger before passing it to ``replay.start``. ``read`` returns
the output written so far.

By default there is no watermark and late rows are never dropped. Jobs whose state would grow without bound accept a
``lateness`` such as ``"30 days"``, which sets the watermark delay: older state is evicted and later rows are dropped.
"""
