"""Delivery-logistics analytics on Spark.

Cleans and validates order, route, warehouse, agent and checkpoint-scan feeds,
then reports delivery delays, route efficiency, warehouse bottlenecks, agent
performance, shipment tracking and on-time KPIs, in batch and as streams.
"""
