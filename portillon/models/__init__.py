"""Saturation prediction, model selection and monitoring, and station types. All models are trained with MLlib."""
