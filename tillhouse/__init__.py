"""A retail sales warehouse on Spark with landing, bronze and silver layers, a star schema and reports."""
