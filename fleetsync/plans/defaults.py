"""Default dates of the jobs: the month close of January 2024.

A run dated 2024-02-01 syncs January (window 2024-01-01 to 2024-01-31) with the
roster as of 2024-01-31. Every job takes these as keyword arguments.
"""

RUN_DATE = "2024-02-01"
CUTOFF = "2024-01-31"
NEXT_MONTH_END = "2024-02-29"
FIRST_DAY = "2024-01-01"
LAST_DAY = "2024-02-29"
BACKFILL_RUN_DATES = ("2024-02-01", "2024-03-01")
STATUS_END = "2024-03-01 00:00:00"
# Forecasts learn up to this day, so that the stored days after it can judge them.
LAST_KNOWN_DAY = "2023-12-10"
