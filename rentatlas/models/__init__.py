"""Rent models: dataset preparation, feature engineering, four regressors, evaluation and serving."""
