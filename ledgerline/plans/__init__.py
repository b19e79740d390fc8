"""End-to-end jobs over the ticket, tumour, mushroom, card-payment and curve tables.

Every job is a function ``(spark, base)`` where ``base`` is the folder holding the input
Parquet tables; it returns a DataFrame and leaves the action to the caller.
"""
