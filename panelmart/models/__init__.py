"""Models fitted to the panel. Spark aggregates the data; only parameters are collected to the driver."""
