"""Jobs: the set-based replay of landed files, loads, audits, reports and models.

Each job is a function of ``(spark, folder)``; most also have a ``*_of`` form
that takes DataFrames, for use over already registered curated tables.
"""
