"""Sales, customer and data-quality reports over the raw tables."""
