"""Table builders, reports and analytics: from staging to the star schema."""
