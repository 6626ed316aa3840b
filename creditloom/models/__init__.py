"""Loan default models and imputers. Rows stay distributed; only parameters are collected."""
