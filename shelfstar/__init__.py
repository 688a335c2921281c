"""shelfstar: product-catalogue analytics on Spark.

Turns a scraped marketplace listing feed into clean typed tables, checks their
quality, deduplicates products, models them as a star schema (category and
product dimensions, a bridge and a dated snapshot fact) and answers
merchandising questions over the warehouse. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
