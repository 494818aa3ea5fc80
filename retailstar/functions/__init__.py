"""Column expressions that clean and parse the departments' text values."""
