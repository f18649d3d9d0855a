"""End-to-end jobs that run the layers in order, from landing files to the published star schema."""
