"""coursepulse: access-log analytics for an online-course site, built on Spark.

Raw request logs are parsed into a typed, geolocated clean log partitioned by
day; malformed lines are set aside with a reason. Daily reports rank courses
by visits, by city and by traffic, and are published into a report store (Parquet
or JDBC) so that any day can be recomputed and replaced safely. A named top-five
leaderboard is exported as JSON.

Every transformation is a ``DataFrame -> DataFrame`` function built from Spark's
built-in column expressions, so Catalyst can prune, push down and code-generate
the whole plan. I/O lives at the edges in :mod:`coursepulse.sources`.
"""

SITE_ZONE = "Asia/Shanghai"
"""Time zone of the site: a log line's day and time of day are read in this zone."""

__version__ = "0.1.0"
