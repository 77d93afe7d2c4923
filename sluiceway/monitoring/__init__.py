"""Analysis of monitoring data from job runs: job listings, logs and metrics."""
