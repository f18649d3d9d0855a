"""Models trained on the star schema: segmentation, risk scoring, forecasting and recommendations."""
