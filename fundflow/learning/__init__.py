"""Models trained on holdings and flows: segmentation, forecasting, risk and recommendations."""
