"""Payment outlier and vendor risk models, model evaluation and the model registry."""
