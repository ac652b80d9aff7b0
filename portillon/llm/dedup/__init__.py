"""Detect and remove duplicate lines and near-duplicate documents."""
