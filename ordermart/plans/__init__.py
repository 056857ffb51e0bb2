"""Jobs and reports built from the operators: bronze, silver, gold, refresh,
reports, data-quality checks, customer analytics and approximate reports."""
