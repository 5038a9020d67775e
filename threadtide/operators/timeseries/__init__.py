"""Weekly term time series: decomposition, periodicity and burst detection."""
