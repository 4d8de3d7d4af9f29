"""Predictive models. Each job trains on data before a cutoff and reports evaluation metrics on data after it."""
