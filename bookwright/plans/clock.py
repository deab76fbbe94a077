"""Default clock and service accounts of the scheduled jobs."""

# As-of clock of the current data cut; pass the run time of the job in production.
NOW = "2026-07-01 07:00:00"
TODAY = "2026-07-01"
LOADER = "svc_loader"
CALENDAR_USER = "svc_calendar"
OPS_USER = "ops_batch"
DEFAULT_CALENDAR = 1
