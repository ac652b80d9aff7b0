"""Structured Streaming jobs over incoming validations and punctuality data.

Fare gates resend and correct counts weeks later, so a watermark must not drop late rows, and without one executor
state would grow unbounded. These jobs keep their state in the target table itself and rewrite only the partitions
that a micro-batch affects. Their final result is independent of arrival order, batching and restarts.
"""
