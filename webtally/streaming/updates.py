"""Apply report statements from a stream that may deliver them more than once and out of order."""

from webtally.indicators.statements import apply_statements
from webtally.streaming.job import StreamJob

STATEMENTS_JOB = StreamJob("report_statements", "report_updates", apply_statements)
