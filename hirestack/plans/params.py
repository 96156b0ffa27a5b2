"""Default parameter values of the jobs (every job also takes them as arguments)."""

import datetime as dt

# Reporting day for the day-relative reports when none is given.
AS_OF = dt.date(2024, 12, 14)
# Point in time for soft deletes and session expiry when none is given.
AS_OF_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
