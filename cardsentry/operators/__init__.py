"""Fraud rules, per-card features and reports, as DataFrame-to-DataFrame functions."""
