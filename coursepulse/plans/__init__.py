"""Jobs and queries: each reads the site's tables from a folder and returns a DataFrame.

Functions here take ``(spark, folder)`` plus keyword parameters with the site's
usual defaults, compose readers from :mod:`coursepulse.sources` with operators
from :mod:`coursepulse.operators`, and leave execution to the caller.
"""
