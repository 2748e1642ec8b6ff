"""Models for home value imputation, tier prediction, forecasting and market segmentation."""
