"""Default job parameters. The values are placeholders that match the sample data.

Deployments override them through run_day, Policy.always_blocked and password.
"""

from datetime import date

# Jobs never read the date from the system clock, so reruns are deterministic.
RUN_DAY = date(2025, 10, 31)

ALWAYS_BLOCKED_DOCUMENTS = ("999.999.901-00", "99999999000900")

# Used if neither a job's password nor the environment variable NOTARY_ARCHIVE_PASSWORD is set.
ARCHIVE_PASSWORD = "protesto-exemplo"
