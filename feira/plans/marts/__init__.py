"""The wide order, customer and product summary tables."""
