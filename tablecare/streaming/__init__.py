"""Streaming jobs that update tables incrementally as files arrive.

Records may be duplicated or arbitrarily late and none may be dropped, so no job sets a watermark. The final
tables are independent of arrival order, micro-batch boundaries and restarts.
"""
