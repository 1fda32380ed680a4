"""DataFrame -> DataFrame operators: windowing, cleaning, reports, audits."""
