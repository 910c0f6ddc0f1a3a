"""Demand, revenue and route network analytics built on the fact tables."""
