"""Operators over DataFrames: cleaning, delays, routes, warehouses, agents, tracking, KPIs."""
