"""Sales, product, customer and market basket reports built on the star schema."""
