"""eventflow: event-stream analytics as Spark DataFrame jobs.

Topics are tables with the columns of a broker consumer record (partition,
offset, timestamp, key, value, headers).  Every operator is a plain function
from DataFrames to DataFrames, planned by Catalyst; the few that need ordered
state per key also have a Structured Streaming form.
"""

from eventflow.session import build_session, workspace

__all__ = ["build_session", "workspace"]
