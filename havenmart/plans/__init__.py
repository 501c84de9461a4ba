"""Jobs that read inputs, apply operators and publish the results to a table store."""
