"""Statistical model fitting.

Spark aggregates the rows into the counts that each model needs. When the questionnaire bounds the number of
groups, as with the 1,024 response patterns, the fit runs in memory on the driver; otherwise it iterates in Spark.
"""
