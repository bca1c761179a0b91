"""Persistable ML stages and the price and spend forest models."""
