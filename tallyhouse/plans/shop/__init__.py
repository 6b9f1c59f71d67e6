"""Pipelines for shop customers, products, orders and line items."""
