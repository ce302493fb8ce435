"""Credit-risk analytics on Spark: load applicants, score loans and monitor the portfolio."""
