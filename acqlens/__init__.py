"""acqlens: install-acquisition economics on Spark.

Loads installs bought from ad networks and the revenue events they earn,
audits the raw feeds, removes duplicate deliveries, attaches revenue to each
install and reports whether buying those installs paid off, overall and by
network, country, app version and install day.  Every operator is a function
from DataFrames to DataFrames, so the plans stay lazy until a sink runs.
"""

from acqlens.config import ReportConfig, DEFAULT_CONFIG

__all__ = ["ReportConfig", "DEFAULT_CONFIG"]
