"""edgetally: a Spark-native archive and report engine for sampled hourly CDN traffic.

The package keeps a long-term archive of a CDN's sampled hourly request groups
(one row per zone, hour, path, country and status), loads new API pulls into it
so that reruns and overlapping pulls are safe, classifies traffic as blog, site
or spam with editable ordered path rules at query time, and reports category
shares, time series, top pages, countries, scanner targets and freshness.

Every operator is a function from DataFrame to DataFrame built on the Spark
DataFrame API, so Catalyst plans, prunes and pushes down the work; I/O happens
only at the edges (``sources``, ``operators.replace`` and ``streaming``).
"""

__version__ = "0.1.0"
