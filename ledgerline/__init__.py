"""Loan-portfolio ELT and reporting on Spark.

Feed pages are landed as a raw (bronze) layer, cleaned into a typed silver
layer, loaded into a loans table and reported on: debt by region, the largest
debtor per region, active loans by country and related views. Every step is a
function from DataFrame to DataFrame built from Spark's own operators.
"""

__version__ = "0.1.0"
