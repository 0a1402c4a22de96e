"""Sales, item, customer and organization reports."""
