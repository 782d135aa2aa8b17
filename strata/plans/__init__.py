"""Table-level plans: cleansing, the star model, checks and reports."""
