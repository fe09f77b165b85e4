"""Report plans over the archive: time series, shares, top lists, freshness and dashboards."""
