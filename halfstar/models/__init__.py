"""Rating models: fitting, tuning and predicting."""
