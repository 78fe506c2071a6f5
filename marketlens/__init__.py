"""Marketplace analytics on Spark.

Turns raw marketplace exports (orders, item lines, payments, reviews, buyers,
products, sellers, category translations and zip geolocation) into fact tables
and daily marts, and answers sales, geography, review, payment, seller, cohort,
recommendation, segmentation and forecasting questions as lazy DataFrame
operators.
"""

__version__ = "0.1.0"
