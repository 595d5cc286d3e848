"""crashlens: fleet-wide crash telemetry analytics on Apache Spark.

The package turns raw vehicle telemetry (one wide, sparse row per reported
frame) into per-crash reports: the first impact of every vehicle-day, the
cleaned frames around it, and the diagnostics a crash analyst reads (driving
style, impact direction, pedal and belt state, driver-assist activity, fault
codes, tire pressure and post-crash safety checks).  Side jobs keep the fault
dictionaries up to date, publish notifications, and run two small analytics
studies (produce orders, k-means clustering).

Everything is a ``DataFrame -> DataFrame`` transformation so Catalyst plans
the whole job; see ``crashlens.plans`` for the end-to-end jobs.
"""

from crashlens.config import CrashConfig, DEFAULT_CONFIG

__all__ = ["CrashConfig", "DEFAULT_CONFIG"]
