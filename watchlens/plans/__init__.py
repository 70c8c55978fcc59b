"""Multi-step jobs built from the operators: the dashboard report, exports,
incremental table maintenance and the named queries."""
