"""Structured Streaming jobs.

Each job processes the available files, stops, and returns metrics from its output table. Rerunning with the
same ``out`` resumes from the checkpoint. If ``every`` is set, for example to ``"5 minutes"``, the job keeps
running and polls for new files at that trigger interval.

Deliveries can resend or correct flights months later, so there are no watermarks and late rows are never dropped.
Spark's state store holds only per-aircraft or per-calendar-period state. State that grows with the number of
flights is stored in the output table itself.
"""
