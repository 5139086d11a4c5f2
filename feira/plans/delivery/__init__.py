"""Delivery analysis and delivery-time regression models."""
